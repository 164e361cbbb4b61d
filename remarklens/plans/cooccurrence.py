"""Jobs on context windows, co-occurrence, PMI and word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remarklens.operators import cooccurrence as C
from remarklens.operators import tokens as T
from remarklens.operators import vectors as V
from remarklens.operators.block_vectors import decompose_in_blocks
from remarklens.operators.matrix import matrix_shape
from remarklens.operators.neighbours import related_words as nearest_words
from remarklens.plans import common
from remarklens.plans.sql import BASE, WINDOWS, with_ctes

WINDOW_SIZE = 8
PAIR_THRESHOLD = 20
SVD_RANK = 16


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.context_windows(common.remarks(spark, tables_dir), WINDOW_SIZE)


def _unigrams(prepared: DataFrame) -> DataFrame:
    """Word shares from per-word counts stored once.

    The counts feed the total and, in the PMI jobs, both sides of the pair
    normalisation; storing them keeps those from each re-tokenising the
    remarks.
    """
    return C.word_shares(common.checkpointed(C.unigram_counts(T.tokenize(prepared, keep=()))))


def _pairs(prepared: DataFrame) -> DataFrame:
    """Pair shares from ``word1 <= word2`` window counts stored once, so the total reads them."""
    windows = T.context_windows(prepared, WINDOW_SIZE, keep=(), packed=True)
    return C.pair_shares(common.checkpointed(C.upper_pair_counts(windows, WINDOW_SIZE)))


def _pmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = common.remarks(spark, tables_dir)
    normalized = C.normalized_cooccurrence(_pairs(prepared), _unigrams(prepared), PAIR_THRESHOLD)
    return C.pmi_matrix(normalized)


def unigram_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's share of all tokens, stop words included."""
    return _unigrams(common.remarks(spark, tables_dir))


UNIGRAM_PROBABILITIES_SQL = with_ctes(BASE, WINDOWS, query="SELECT word, n, p FROM unigrams")


def context_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sliding window of eight adjacent tokens within a remark."""
    return _windows(spark, tables_dir)


CONTEXT_WINDOWS_SQL = with_ctes(BASE, WINDOWS, query="SELECT activity_id, logged_at, start, words FROM windows")


def window_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of each context window, repeats kept."""
    return T.window_tokens(_windows(spark, tables_dir))


WINDOW_TOKENS_SQL = with_ctes(
    BASE, WINDOWS, query="SELECT activity_id, logged_at, start, unnest(words) AS word FROM windows"
)


def cooccurrence_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows holding each ordered word pair, and the pair's share of all pair counts."""
    return _pairs(common.remarks(spark, tables_dir))


COOCCURRENCE_PROBABILITIES_SQL = with_ctes(BASE, WINDOWS, query="SELECT word1, word2, n, p FROM cooccurrence")


def normalized_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent window pairs with p divided by both unigram probabilities."""
    prepared = common.remarks(spark, tables_dir)
    return C.normalized_cooccurrence(_pairs(prepared), _unigrams(prepared), PAIR_THRESHOLD)


NORMALIZED_COOCCURRENCE_SQL = with_ctes(
    BASE, WINDOWS, query="SELECT word1, word2, n, p, p1, p2, p_together FROM normalized"
)


def pmi_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse base-10 PMI matrix of the frequent window pairs."""
    return _pmi(spark, tables_dir)


PMI_MATRIX_SQL = with_ctes(BASE, WINDOWS, query="SELECT word1, word2, pmi FROM pmi")


def pmi_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and sparsity of the PMI matrix."""
    return matrix_shape(_pmi(spark, tables_dir), "word1", "word2", "pmi")


PMI_MATRIX_SHAPE_SQL = with_ctes(
    BASE,
    WINDOWS,
    query="""SELECT count(DISTINCT word1) AS n_rows, count(DISTINCT word2) AS n_cols,
       count(*) FILTER (WHERE pmi <> 0) AS n_nonzero,
       1 - count(*) FILTER (WHERE pmi <> 0) / nullif(count(DISTINCT word1) * count(DISTINCT word2), 0) AS sparsity
FROM pmi""",
)


def pmi_singular_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 largest singular values of the PMI matrix."""
    return V.singular_values(_pmi(spark, tables_dir), SVD_RANK)


def word_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word vectors from the PMI matrix's left singular vectors, with its singular values.

    The singular values are stored beside the vectors; the vectors are returned.
    """
    out = common.output_dir(spark, out_dir, "word-vectors")
    pmi = common.store(_pmi(spark, tables_dir), out, "pmi")
    values, vectors = V.decompose(pmi, SVD_RANK, stored=True)
    common.store(values, out, "singular_values")
    return common.store(vectors, out, "word_vectors")


def word_vectors_256(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word vectors of 256 components, for searches and models that need finer distinctions than 16 give.

    The singular values of the same components are stored beside the vectors; the vectors are returned.
    """
    out = common.output_dir(spark, out_dir, "word-vectors-256")
    pmi = common.store(_pmi(spark, tables_dir), out, "pmi")
    values, vectors = decompose_in_blocks(pmi, 256)
    common.store(values, out, "singular_values")
    return common.store(vectors, out, "word_vectors")


def related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word with a word vector, the ten words used most alike."""
    return nearest_words(word_vectors(spark, tables_dir), 10)
