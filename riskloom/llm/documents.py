"""Document keys, and helpers for joining per-document results back to corpus rows.

A corpus is a DataFrame with ``doc_id`` and ``text``. All operators follow these rules:

* Null text is treated as empty. Texts are never truncated.
* A document is identified by its id and text. Ids may be null or shared by different texts. Rows
  with the same id and text are the same document, and each gets that document's result.
* Documents are ordered by id, nulls last, and then by text hash. This order breaks all ties.
* Reports read only the columns they need. Filters pass all other columns through unchanged,
  regardless of their names.
* An empty corpus gives an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from riskloom.operators.frames import union_all
from riskloom.sources.scratch import cut_lineage

MAX_BROADCAST_VALUES = 500_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite key that identifies a document and sorts in document order."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and ``text`` for each row."""
    return docs.select(document_key().alias("doc_key"), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and all columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc_key"), struct("*").alias("row"))


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str, element_count: Column | None = None
) -> DataFrame:
    """Join rows containing text to a narrow table with one row per ``doc_key``.

    The size of ``results`` is computed first; ``element_count`` gives the number of array elements
    per row. A small table is broadcast to avoid shuffling the texts. A large one uses a shuffle
    hash join, so the texts are shuffled once and never sorted.
    """
    results = cut_lineage(results)
    size = (
        results.agg(
            F.sum(lit(1) if element_count is None else element_count + 1)
        ).first()[0]
        or 0
    )
    strategy = "broadcast" if size <= MAX_BROADCAST_VALUES else "shuffle_hash"
    return docs.join(results.hint(strategy), "doc_key", how)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    per_class: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a hash-based sample of labelled ids.

    ``max_rows`` limits the whole sample, or each class if ``per_class`` is set. If an id has
    several texts, the one that sorts last is used.
    """

    def sample_ids(df: DataFrame) -> DataFrame:
        return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)

    ids = get_consistent_labels(labels, label_col)
    strata = [ids.filter("label = 0"), ids.filter("label = 1")] if per_class else [ids]
    sampled_ids = union_all(map(sample_ids, strata))
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
