"""Classify tokens as random strings or ordinary identifiers with character-level Markov models."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_format,
    date_from_unix_date,
    elt,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    translate,
    trim,
    unhex,
    upper,
    xxhash64,
)

from tabulyst.functions.columns import col
from tabulyst.llm.frames import bounded_sample
from tabulyst.llm.texts import text_or_empty, offsets_to_segment_ids, to_buffer
from tabulyst.support.batches import aggregate_batches, to_numpy
from tabulyst.support.parallel import get_parallelism
from tabulyst.support.small import small_frame

# Model symbols by character class. The first is both the start symbol and the unknown symbol.
SYMBOL_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(SYMBOL_CLASSES)
BYTE_TO_SYMBOL = np.array([max(ALPHABET.find(chr(byte)), 0) for byte in range(256)])
COUNTS_SHAPE = (2, len(ALPHABET), len(ALPHABET), len(ALPHABET))

# Interpolation weights for the trigram, bigram and character-class bigram models.
ORDER_WEIGHTS = (0.45, 0.3, 0.25)
BACKOFF_COUNT = 20

WORDS_PER_IDENTIFIER = 3

# Common words in identifiers, included so that the model learns them even from a prose corpus.
PROGRAMMING_WORDS = """
    abstract access account add address array async attribute backup base block buffer build byte
    cache callback check child class click client close column config connection context copy count
    create current data date debug default delete display document download element empty error
    event exception execute export factory field file filter find flag folder format frame function
    get global group handler header helper http image index input item java job json key layout
    length level library link list load local lock log manager map max message method model module
    name network new next node null number object offset open option output package page parse path
    policy product project property proxy public query queue range read request response result row
    save search server service session set size source stack start state stream string style system
    table task test text thread time type update user util value version view warning window worker
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) of each symbol given the previous two."""

    log_ratios: np.ndarray

    def evidence(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio. Positive values suggest a random string."""
        trigrams, token_indices = _trigrams(tokens)
        return np.bincount(token_indices, self.log_ratios.take(trigrams), len(tokens))


def fit_randomness_model(
    samples: DataFrame, token_column: str = "token", label_column: str = "is_random"
) -> RandomnessModel:
    """Fit a model from the trigram counts of all labelled tokens, ignoring rows with nulls.

    With no samples, both Markov models are uniform and every log-likelihood ratio is 0.
    """

    def count_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        trigrams, token_indices = _trigrams(batch["token"])
        flat_indices = (
            to_numpy(batch["label"])[token_indices] * len(ALPHABET) ** 3 + trigrams
        )
        return np.bincount(flat_indices, minlength=np.prod(COUNTS_SHAPE)).reshape(
            COUNTS_SHAPE
        )

    labelled = samples.select(
        col(token_column).alias("token"),
        col(label_column).cast("boolean").alias("label"),
    )
    counts = aggregate_batches(
        labelled.dropna(), count_trigrams, summary_bytes=8 * int(np.prod(COUNTS_SHAPE))
    )
    p_ordinary, p_random = map(
        _next_symbol_probabilities, np.zeros(COUNTS_SHAPE) if counts is None else counts
    )
    return RandomnessModel(np.log(p_random / p_ordinary).astype(np.float32))


def generate_labelled_tokens(
    docs: DataFrame,
    max_documents: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_random`` training data for an unlabelled corpus.

    Negative examples are identifiers in common naming conventions, built from programming words
    and the words of up to ``max_documents`` randomly sampled documents. An equal number of positive
    examples are hash digests in common key encodings.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sample = bounded_sample(texts, "id", max_documents, seed).select("text")
    vocabulary = small_frame(
        docs.sparkSession, [[" ".join(PROGRAMMING_WORDS * 200)]], "text string"
    )
    phrase_regex = rf"(?:\b[A-Za-z][a-z]*\b\W+){{{WORDS_PER_IDENTIFIER}}}"
    phrases = (
        sample.union(vocabulary)
        .repartition(get_parallelism(docs.sparkSession))
        .select(
            posexplode(regexp_extract_all("text", lit(phrase_regex), 0)).alias(
                "at", "phrase"
            )
        )
        .withColumn("draw", xxhash64(lit(seed), "at", "phrase"))
    )
    token_pair = array(_random_identifier(F.col("phrase")), _random_string())
    labelled = phrases.select(posexplode(token_pair).alias("label", "token"))
    return labelled.select("token", (F.col("label") == 1).alias("is_random"))


def _random_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64("draw", lit(salt)), upper_bound).cast("int")


def _random_choice(salt: str, *choices: Column) -> Column:
    return elt(_random_int(salt, len(choices)) + 1, *choices)


def _random_identifier(phrase: Column) -> Column:
    vocabulary = split(lit(" ".join(PROGRAMMING_WORDS)), " ")
    indices = (
        _random_int(f"word {n}", len(PROGRAMMING_WORDS))
        for n in range(WORDS_PER_IDENTIFIER)
    )
    phrase_words = lower(trim(regexp_replace(phrase, r"\W+", " ")))
    words = _random_choice(
        "source", phrase_words, concat_ws(" ", *(vocabulary[i] for i in indices))
    )
    cased = _random_choice(
        "case", words, words, initcap(words), initcap(words), upper(words)
    )
    date = date_format(date_from_unix_date(_random_int("day", 25_000)), "yyyy MM dd")
    suffix = _random_choice(
        "suffix", date, _random_int("serial", 3000).cast("string"), *[lit("")] * 6
    )
    separator = _random_choice("joint", *map(lit, ("", "", "_", "_", "-", "/")))
    return replace(trim(concat_ws(" ", cased, suffix)), lit(" "), separator)


def _random_string() -> Column:
    hex_digest = sha2(F.col("draw").cast("string"), 256).substr(1, 36)
    base64 = F.base64(unhex(hex_digest))
    alnum = translate(base64, "+/", "")
    encodings = (
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
    )
    return _random_choice("encoding", hex_digest, upper(hex_digest), *encodings)


def _trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the trigram ending at each byte and the index of the token containing it."""
    buffer, offsets = to_buffer(tokens)
    symbols = BYTE_TO_SYMBOL[buffer]
    token_indices = offsets_to_segment_ids(offsets)
    positions = np.arange(len(buffer)) - offsets[token_indices]
    first, second = (np.roll(symbols, lag) * (positions >= lag) for lag in (2, 1))
    return (first * len(ALPHABET) + second) * len(ALPHABET) + symbols, token_indices


def _next_symbol_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | previous two), backing off to lower-order models for rare contexts."""

    def smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (counts + BACKOFF_COUNT * prior) / (
            counts.sum(-1, keepdims=True) + BACKOFF_COUNT
        )

    class_sizes = np.array([len(symbols) for symbols in SYMBOL_CLASSES])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    bigrams = trigrams.sum(axis=0)
    class_transitions = smooth(
        membership.T @ bigrams @ membership, class_sizes / class_sizes.sum()
    )
    class_model = membership @ (class_transitions / class_sizes) @ membership.T
    bigram_model = smooth(bigrams, class_model)
    models = (smooth(trigrams, bigram_model), bigram_model, class_model)
    return sum(
        weight * model for weight, model in zip(ORDER_WEIGHTS, models, strict=True)
    )
