"""Jobs on term weights: term counts, tf-idf, the document-term matrix, similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarklens.operators import matrix as M
from remarklens.operators import weights as Wt
from remarklens.operators.authors import top_authors
from remarklens.operators.prepare import keep_authors
from remarklens.operators.tokens import tokenize
from remarklens.plans import common
from remarklens.plans.sql import BASE, WEIGHTS, with_ctes
from remarklens.sources.tables import read_table


def _term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Wt.term_counts(tokenize(common.remarks(spark, tables_dir), keep=("author",)))


def _tf_idf_and_top(spark: SparkSession, tables_dir: str):
    prepared = common.remarks(spark, tables_dir)
    counts = common.checkpointed(Wt.term_counts(tokenize(prepared, keep=("author",))))
    weights = Wt.tf_idf(Wt.with_totals(counts))
    return weights, top_authors(prepared, common.TOP_AUTHORS)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per author, stop words included."""
    return _term_counts(spark, tables_dir)


TERM_COUNTS_SQL = with_ctes(BASE, WEIGHTS, query="SELECT author, word, n FROM term_counts")


def with_author_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author word counts with the author's total token count."""
    return Wt.with_totals(_term_counts(spark, tables_dir))


WITH_AUTHOR_TOTALS_SQL = with_ctes(BASE, WEIGHTS, query="SELECT author, word, n, total FROM with_totals")


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf, idf and tf-idf per (author, word), a document being all text by one author."""
    return Wt.tf_idf(Wt.with_totals(common.checkpointed(_term_counts(spark, tables_dir))))


TF_IDF_SQL = with_ctes(BASE, WEIGHTS, query="SELECT author, word, n, total, tf, idf, tf_idf FROM tf_idf")


def tf_idf_by_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf-idf of already tokenised report words, each report a document."""
    return Wt.tf_idf_by_group(read_table(spark, tables_dir, "report_words"), "report")


TF_IDF_BY_REPORT_SQL = """
WITH cleaned AS (
  SELECT report, regexp_replace(word, '[^A-Za-z]', '', 'g') AS word FROM report_words
  WHERE report IS NOT NULL AND report NOT IN ('', 'NA') AND word IS NOT NULL AND word NOT IN ('', 'NA')
),
counts AS (
  SELECT report, word, count(*) AS n FROM cleaned WHERE word <> '' GROUP BY report, word
),
totals AS (
  SELECT report, word, n, sum(n) OVER (PARTITION BY report) AS total,
         count(*) OVER (PARTITION BY word) AS df FROM counts
)
SELECT report, word, n, n / total AS tf, ln((SELECT count(DISTINCT report) FROM counts) / df) AS idf,
       n / total * ln((SELECT count(DISTINCT report) FROM counts) / df) AS tf_idf
FROM totals
"""


def top_tf_idf_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest tf-idf rows across the 15 most active authors together, ties kept."""
    weights, top = _tf_idf_and_top(spark, tables_dir)
    return Wt.top_tf_idf_terms(weights, top, 20)


TOP_TF_IDF_TERMS_SQL = with_ctes(
    BASE,
    WEIGHTS,
    query="""SELECT author, word, tf_idf FROM (
  SELECT author, word, tf_idf, rank() OVER (ORDER BY round(tf_idf, 12) DESC) AS r
  FROM tf_idf WHERE author IN (SELECT author FROM top_authors))
WHERE r <= 20""",
)


def document_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse author-by-word tf-idf matrix of the 15 most active authors."""
    weights, top = _tf_idf_and_top(spark, tables_dir)
    return M.document_term_matrix(weights, top)


DOCUMENT_TERM_MATRIX_SQL = with_ctes(BASE, WEIGHTS, query="SELECT row_key, col_key, value FROM dtm")


def matrix_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense 10 by 5 block of the document-term matrix by leading position."""
    weights, top = _tf_idf_and_top(spark, tables_dir)
    return M.matrix_slice(common.checkpointed(M.document_term_matrix(weights, top)), 10, 5)


MATRIX_SLICE_SQL = with_ctes(
    BASE,
    WEIGHTS,
    query="""SELECT r.row_key, c.col_key, coalesce(d.value, 0.0) AS value
FROM (SELECT row_key FROM dtm GROUP BY row_key ORDER BY max(value) DESC, row_key LIMIT 10) r
CROSS JOIN (SELECT col_key FROM dtm GROUP BY col_key ORDER BY max(value) DESC, col_key LIMIT 5) c
LEFT JOIN dtm d ON d.row_key = r.row_key AND d.col_key = c.col_key""",
)


def dtm_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and sparsity of the top authors' document-term matrix."""
    weights, top = _tf_idf_and_top(spark, tables_dir)
    narrowed = keep_authors(weights.select("author", "word", "tf_idf"), top)
    return M.matrix_shape(narrowed, "author", "word", "tf_idf")


DTM_SHAPE_SQL = with_ctes(
    BASE,
    WEIGHTS,
    query="""SELECT count(DISTINCT author) AS n_rows, count(DISTINCT word) AS n_cols,
       count(*) FILTER (WHERE tf_idf <> 0) AS n_nonzero,
       1 - count(*) FILTER (WHERE tf_idf <> 0) / nullif(count(DISTINCT author) * count(DISTINCT word), 0) AS sparsity
FROM tf_idf WHERE author IN (SELECT author FROM top_authors)""",
)


def author_vocabulary_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cosine similarity of the top authors' tf-idf vectors, for every pair of them.

    The job stores the term-weight table first; the top tf-idf terms, the
    document-term matrix and the similarities are all derived from the
    stored table and stored beside it. It returns the similarities.
    """
    out = common.output_dir(spark, out_dir, "vocabulary-comparison")
    weights, top = _tf_idf_and_top(spark, tables_dir)
    stored = common.store(weights, out, "tf_idf")
    top = common.store(top, out, "top_authors")
    common.store(Wt.top_tf_idf_terms(stored, top, 20), out, "top_tf_idf_terms")
    dtm = common.store(M.document_term_matrix(stored, top), out, "document_term_matrix")
    return common.store(M.cosine_similarity_of_keys(dtm, top), out, "cosine")


AUTHOR_VOCABULARY_COMPARISON_SQL = with_ctes(
    BASE,
    WEIGHTS,
    query="""SELECT a.author AS author1, b.author AS author2,
  CASE WHEN coalesce(na.norm, 0) * coalesce(nb.norm, 0) = 0 THEN NULL
       ELSE coalesce((SELECT sum(x.value * y.value) FROM dtm x JOIN dtm y ON x.col_key = y.col_key
                      WHERE x.row_key = a.author AND y.row_key = b.author), 0) / (na.norm * nb.norm) END AS cosine
FROM top_authors a JOIN top_authors b ON a.author < b.author
LEFT JOIN (SELECT row_key, sqrt(sum(value * value)) AS norm FROM dtm GROUP BY row_key) na ON na.row_key = a.author
LEFT JOIN (SELECT row_key, sqrt(sum(value * value)) AS norm FROM dtm GROUP BY row_key) nb ON nb.row_key = b.author""",
)


def similar_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely every other author's vocabulary resembles that of the most active one."""
    prepared = common.remarks(spark, tables_dir)
    counts = common.checkpointed(Wt.term_counts(tokenize(prepared, keep=("author",))))
    weights = common.checkpointed(Wt.tf_idf(Wt.with_totals(counts)).select("author", "word", "tf_idf"))
    top = common.checkpointed(top_authors(prepared, 1))
    return M.cosine_with_author(weights, top.select("author").scalar())


SIMILAR_AUTHORS_SQL = with_ctes(
    BASE,
    WEIGHTS,
    """norms AS (SELECT author, sqrt(sum(tf_idf * tf_idf)) AS norm FROM tf_idf GROUP BY author),
dots AS (
  SELECT a.author, sum(a.tf_idf * b.tf_idf) AS dot
  FROM tf_idf a JOIN tf_idf b ON a.word = b.word AND b.author = (SELECT author FROM top_author)
  GROUP BY a.author
)""",
    query="""SELECT n.author, CASE WHEN n.norm * m.norm = 0 THEN NULL ELSE coalesce(d.dot, 0) / (n.norm * m.norm) END AS cosine
FROM norms n JOIN norms m ON m.author = (SELECT author FROM top_author) LEFT JOIN dots d ON d.author = n.author
WHERE n.author <> m.author""",
)


def author_similarity_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of the tf-idf vectors of every pair of authors, zero pairs included.

    Every author with at least one token takes part. The term counts are
    stored once; the tf-idf cells and the author list both derive from them.
    """
    counts = common.checkpointed(_term_counts(spark, tables_dir))
    weights = Wt.tf_idf(Wt.with_totals(counts))
    cells = weights.select(F.col("author").alias("row_key"), F.col("word").alias("col_key"), F.col("tf_idf").alias("value"))
    return M.cosine_similarity_all(cells, counts.select("author").distinct())


AUTHOR_SIMILARITY_ALL_SQL = with_ctes(
    BASE,
    WEIGHTS,
    """all_cells AS (
  SELECT author AS row_key, word AS col_key, tf_idf AS value FROM tf_idf WHERE tf_idf <> 0
),
all_authors AS (SELECT DISTINCT author FROM tf_idf),
all_norms AS (SELECT row_key, sqrt(sum(value * value)) AS norm FROM all_cells GROUP BY row_key),
all_dots AS (
  SELECT x.row_key AS author1, y.row_key AS author2, sum(x.value * y.value) AS dot
  FROM all_cells x JOIN all_cells y ON x.col_key = y.col_key AND x.row_key < y.row_key
  GROUP BY x.row_key, y.row_key
)""",
    query="""SELECT a.author AS author1, b.author AS author2,
  CASE WHEN coalesce(na.norm, 0) * coalesce(nb.norm, 0) = 0 THEN NULL
       ELSE coalesce(d.dot, 0) / (na.norm * nb.norm) END AS cosine
FROM all_authors a JOIN all_authors b ON a.author < b.author
LEFT JOIN all_dots d ON d.author1 = a.author AND d.author2 = b.author
LEFT JOIN all_norms na ON na.row_key = a.author
LEFT JOIN all_norms nb ON nb.row_key = b.author""",
)
