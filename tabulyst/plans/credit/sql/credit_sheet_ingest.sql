-- The spreadsheet rows whose 25 named cells are all whole numbers.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_name ORDER BY row_id) AS place
    FROM credit_sheet_rows
),
headers AS (
    SELECT sheet_name, list_transform(cells, lambda cell: lower(trim(cell, ' '))) AS names
    FROM numbered WHERE place = 2
),
picked AS (
    SELECT row_id, list_transform([
        'id', 'limit_bal', 'sex', 'education', 'marriage', 'age', 'pay_0', 'pay_2', 'pay_3',
        'pay_4', 'pay_5', 'pay_6', 'bill_amt1', 'bill_amt2', 'bill_amt3', 'bill_amt4',
        'bill_amt5', 'bill_amt6', 'pay_amt1', 'pay_amt2', 'pay_amt3', 'pay_amt4', 'pay_amt5',
        'pay_amt6',
        'default payment next month'
    ], lambda name: regexp_extract(
        cells[list_position(names, name)], '^ *(-?[0-9]+)(\.0)? *$', 1
    )) AS digits
    FROM numbered JOIN headers USING (sheet_name)
    WHERE place > 2
),
typed AS (
    SELECT row_id, try_cast(digits[1] AS BIGINT) AS account_id,
        try_cast(digits[2] AS INT) AS limit_bal,
        try_cast(digits[3] AS INT) AS sex,
        try_cast(digits[4] AS INT) AS education,
        try_cast(digits[5] AS INT) AS marriage,
        try_cast(digits[6] AS INT) AS age,
        try_cast(digits[7] AS INT) AS pay_0,
        try_cast(digits[8] AS INT) AS pay_2,
        try_cast(digits[9] AS INT) AS pay_3,
        try_cast(digits[10] AS INT) AS pay_4,
        try_cast(digits[11] AS INT) AS pay_5,
        try_cast(digits[12] AS INT) AS pay_6,
        try_cast(digits[13] AS INT) AS bill_amt1,
        try_cast(digits[14] AS INT) AS bill_amt2,
        try_cast(digits[15] AS INT) AS bill_amt3,
        try_cast(digits[16] AS INT) AS bill_amt4,
        try_cast(digits[17] AS INT) AS bill_amt5,
        try_cast(digits[18] AS INT) AS bill_amt6,
        try_cast(digits[19] AS INT) AS pay_amt1,
        try_cast(digits[20] AS INT) AS pay_amt2,
        try_cast(digits[21] AS INT) AS pay_amt3,
        try_cast(digits[22] AS INT) AS pay_amt4,
        try_cast(digits[23] AS INT) AS pay_amt5,
        try_cast(digits[24] AS INT) AS pay_amt6,
        try_cast(digits[25] AS INT) AS default_next_month
    FROM picked
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
