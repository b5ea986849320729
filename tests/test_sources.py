"""Tests for the source readers. All test data is synthetic, and much is deliberately malformed."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulyst.sources import csv_files, json_inference, json_lines, sheets, wide_exports
from tabulyst.support.settings import session_setting
from tests.comparison import rows


@pytest.fixture
def files(tmp_path):
    def write_files(*contents):
        for index, content in enumerate(contents):
            (tmp_path / f"part-{index}.txt").write_text(content, encoding="utf-8")
        return str(tmp_path)

    return write_files


def test_read_csv_handles_quotes_commas_and_newlines_in_quoted_fields(spark, files):
    path = files('id,note,size\n1,"a, ""b""\nc", 2 \n2,,3\n')
    assert rows(csv_files.read_csv(spark, path)) == [
        ("1", 'a, "b"\nc', " 2 "),
        ("2", None, "3"),
    ]
    typed_df = csv_files.read_csv(
        spark, path, "id int, note string, size string", nrows=1
    )
    assert [row.id for row in typed_df.collect()] == [1]


def test_csv_type_inference_uses_rows_from_all_files(spark, files):
    header = "claim id,pay-out,huge,day,flag,void\n"
    path = files(
        f"{header}1,2,1,2019-03-07,true,", f"{header}2,2.5,{1 << 63},2019-03-08,false,"
    )
    assert csv_files.read_csv_inferring_types(spark, path).dtypes == [
        ("claimid", "bigint"),
        ("pay_out", "double"),
        ("huge", "double"),
        ("day", "string"),
        ("flag", "string"),
        ("void", "string"),
    ]


def test_unnamed_column_gets_positional_name(spark, files):
    df = csv_files.read_csv_inferring_types(spark, files(",carat\n1,0.2\n"))
    assert (df.columns, rows(df)) == (["_c0", "carat"], [(1, 0.2)])


@pytest.mark.parametrize("header", ["a b,ab", "a,a", "a-b,a_b"])
def test_rejects_column_names_that_collide_after_sanitizing(spark, files, header):
    with pytest.raises(ValueError, match="collide"):
        csv_files.read_csv_inferring_types(spark, files(f"{header}\n1,2\n"))


def test_read_json_nulls_type_mismatches_and_quarantines_invalid_lines(spark, files):
    valid_lines = [
        '{"id": 1, "name": "caf\\u00e9 ", "lat": 3, "extra": {"name": "inner"}}',
        ' { "lat":-1e2 ,\r"name":7,\t"id":2 } \r',
        '{"id": 3, "name": ["x"], "lat": "4.5", "NAME": "other case"}',
        '{"id": 12, "id": 4, "extra": {"a": 1, "a": 2}}',
    ]
    invalid_lines = {
        "blank": ["", "  "],
        "not a JSON object": [
            "link lost",
            "null",
            '{"id": 4, "name": "cut',
            '[{"id": 5}]',
            "{'id': 6}",
            '{"id": 7} trailing',
            '{"id": 8},{"id": 9}',
            '{"id": 10}]',
            '{"id": 11, "lat": NaN}',
        ],
        "no valid id": ["{}", '{"id": "12"}', '{"id": 13.0}', f'{{"id": {1 << 63}}}'],
    }
    lines = valid_lines + [line for group in invalid_lines.values() for line in group]
    schema = "id bigint, name string, latitude double"
    parsed = json_lines.read_json(
        spark, files("\n".join(lines)), schema, "id", {"latitude": "lat"}
    )
    assert rows(parsed.rows) == [
        (1, "café ", 3),
        (2, None, -100),
        (3, None, None),
        (4, None, None),
    ]
    expected = sorted(
        (reason, line) for reason, group in invalid_lines.items() for line in group
    )
    assert rows(parsed.quarantine.select("reason", "line")) == expected
    assert rows(parsed.counts()) == [(len(lines), 4, len(expected))]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_schema_discovery_reports_mixed_type_and_sparse_fields(frame):
    objects = [
        '{"a": 1, "b": 1, "c": null, "d": {}}',
        '{"a": 1.0, "b": true, "e": 1, "e": []}',
    ]
    lines = [*objects, "junk", "[1]"]
    assert rows(json_lines.discover_schema(frame(zip(lines), "line string"))) == [
        ("a", "double", 2, 2, 2),
        ("b", "string", 2, 2, 2),
        ("c", "string", 1, 0, 0),
        ("d", "struct", 1, 1, 1),
        ("e", "array", 1, 1, 1),
    ]


def test_schema_inference_handles_nested_fields_mixed_types_and_case_collisions(
    spark, files
):
    lines = [
        '{"n": 9, "n": 1, "N": "up", "radio": {"dbm": 2, "on": true}, "codes": [1, null, 2.5]}',
        '{"n": 3, "radio": {"dbm": -4, "off": {}}, "codes": [], "mix": [1, "a"], "none": null}',
        '{"radio": null, "mix": 5, "empty": []}',
        '{"n": 100} trailing',
        "[1]",
    ]
    parsed, schema = json_inference.read_json_inferring_schema(
        spark, files("\n".join(lines))
    )
    assert rows(parsed.counts()) == [(5, 3, 2)]
    typed_df = parsed.rows.select("n", "N_", "radio.dbm")
    assert rows(typed_df) == [(None,) * 3, (1, "up", 2), (3, None, -4)]
    profile_df = json_inference.profile_fields(parsed.rows, schema, "n")
    columns = [
        "path",
        "data_type",
        "present",
        "mean",
        "max_text",
        F.round("correlation", 9),
    ]
    assert rows(profile_df.select(*columns)) == [
        ("N", "string", 1, None, "up", None),
        ("codes", "array", 2, None, None, None),
        ("codes[]", "double", 2, 1.75, None, None),
        ("empty", "array", 1, None, None, None),
        ("empty[]", "string", 0, None, None, None),
        ("mix", "string", 2, None, '[1,"a"]', None),
        ("n", "long", 2, 2, None, 1),
        ("none", "string", 0, None, None, None),
        ("radio", "struct", 2, None, None, None),
        ("radio.dbm", "long", 2, -1, None, -1),
        ("radio.off", "struct", 1, None, None, None),
        ("radio.on", "boolean", 1, None, None, None),
    ]


def test_csv_without_multiline_fields_is_split_into_multiple_partitions(spark, files):
    path = files("id,note\n" + '1,"a, b"\n' * 2000)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        df = csv_files.read_csv(spark, path)
        assert df.rdd.getNumPartitions() > 2 and df.count() == 2000


def test_each_sheet_is_parsed_with_its_own_header(frame):
    data = [
        (10, "one", ["banner"]),
        (20, "one", [" AGE ", "Id", "age", None]),
        (30, "one", ["41.0", " 7 ", "ignored"]),
        (40, "one", ["41.5", "8"]),
        (50, "one", ["41"]),
        (15, "two", []),
        (25, "two", ["id", "note"]),
        (35, "two", ["9", "30"]),
        (60, "only a banner", ["id", "age"]),
    ]
    sheets_df = frame(
        data[::-1], "row_id bigint, sheet_name string, cells array<string>"
    )
    schema = StructType.fromDDL("account bigint, age int")
    parsed = sheets.parse_integer_sheets(sheets_df, schema, {"account": "id"})
    assert rows(parsed.rows) == [(30, 7, 41)]
    assert rows(parsed.headers) == [("one", 20, []), ("two", 25, ["age"])]
    assert rows(parsed.quarantine.select("row_id", "reason")) == [
        (35, "absent or invalid: age"),
        (40, "absent or invalid: age"),
        (50, "absent or invalid: account"),
    ]


def test_read_wide_exports_unpivots_to_long_format(spark, files):
    first_csv = (
        '"";"A";"B"\n"2013-03-31 01:15:00"; 1,5 ;ERR\n\n"2013-02-30 00:15:00";1;2\n'
    )
    second_csv = ";C\n2011-01-01 00:15:00;-2.25\n2011-01-01 00:30:00;1;2\n"
    parsed = wide_exports.read_wide_exports(spark, files(first_csv, second_csv))
    assert rows(parsed.rows.select("series", "ts", "value")) == [
        ("A", datetime(2013, 3, 31, 1, 15), 1.5),
        ("B", datetime(2013, 3, 31, 1, 15), None),
        ("C", datetime(2011, 1, 1, 0, 15), -2.25),
    ]
    assert rows(parsed.quarantine.select("line_id", "reason")) == [
        (2, "wrong number of fields"),
        (3, "invalid time"),
        (6, "wrong number of fields"),
    ]
