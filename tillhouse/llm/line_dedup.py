"""Deduplicate lines across documents, using only built-in Spark functions.

Lines are reduced to 128-bit hashes, range-partitioned, and sorted by hash, document and position.
For each hash, the first document in sort order keeps the line. Results are encoded as one
compressed bitmap per document, which is built without shuffling text and can be stored and applied
later.

A bitmap is an array of ``(skip, bits)`` entries: ``skip`` blocks of 64 lines that are all kept,
followed by a 64-line block in which a line is kept if its bit is set, least significant bit first.
Lines after the last entry are kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WHITESPACE, hint_shuffle_hash, stored, texts
from tillhouse.session import get_shuffle_partitions

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HASH_COLUMNS = ["high", "low"]
_BITMAP_TYPE = "array<struct<skip: int, bits: long>>"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, keep_in: str = "last"
) -> DataFrame:
    """Return ``(doc_id, n_dropped, bitmap)`` for each document with lines to drop.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lower-cased. A key
    of at least ``min_chars`` characters that appears in at least ``min_docs`` documents is kept
    only in the ``"first"`` or ``"last"`` of them by ``doc_id``, which retains every occurrence.
    """
    if keep_in not in ("first", "last"):
        raise ValueError(f"keep_in must be 'first' or 'last', not {keep_in!r}")
    sort_fn, agg_fn = (F.asc, F.min) if keep_in == "first" else (F.desc, F.max)
    sort_keys = [sort_fn("doc_id"), "position"]
    hash_window = Window.partitionBy(*_HASH_COLUMNS, "stripe").orderBy(*sort_keys)
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_salted = F.col("stripe").isNotNull()

    occurrences = stored(
        _salt_skewed_hashes(stored(_hash_lines(texts(docs), min_chars)))
        .repartitionByRange(*_HASH_COLUMNS, "stripe")
        .sortWithinPartitions(*_HASH_COLUMNS, "stripe", *sort_keys)
        .withColumn(
            "opens_document",
            ~F.lag("doc_id").over(hash_window).eqNullSafe(F.col("doc_id")),
        )
        .select(
            *_HASH_COLUMNS,
            "stripe",
            "doc_id",
            "position",
            F.first("doc_id").over(unbounded_window).alias("keeper"),
            F.count_if("opens_document").over(unbounded_window).alias("holders"),
        )
        .filter(is_salted | (F.col("holders") >= min_docs))
    )
    # Safe to broadcast: the number of salted hashes is bounded by the partition count.
    salted_totals = (
        occurrences.filter(is_salted)
        .select(*_HASH_COLUMNS, "stripe", "keeper", "holders")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(
            agg_fn("keeper").alias("overall_keeper"),
            F.sum("holders").alias("all_holders"),
        )
    )
    dropped_lines = occurrences.join(
        F.broadcast(salted_totals), _HASH_COLUMNS, "left"
    ).filter(
        (F.coalesce("all_holders", "holders") >= min_docs)
        & (F.coalesce("overall_keeper", "keeper") != F.col("doc_id"))
    )
    return stored(_encode_bitmaps(dropped_lines))


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter the lines of ``text`` by ``bitmap`` and rejoin them. A null bitmap keeps all lines."""
    keep_all_mask = F.lit(-1).cast("long")
    masks = F.flatten(
        F.transform(
            bitmap,
            lambda e: F.array_append(F.array_repeat(keep_all_mask, e.skip), e.bits),
        )
    )

    def filter_lines(masks: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            mask = F.coalesce(F.get(masks, F.shiftright(position, 6)), keep_all_mask)
            return F.getbit(mask, position % 64) == 1

        return F.array_join(F.filter(F.split(text, "\n"), should_keep), "\n")

    # Wrap the masks in an array so they are decompressed once per text, not once per line.
    return F.when(bitmap.isNull(), text).otherwise(
        F.transform(F.array(masks), filter_lines)[0]
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, keep_in: str = "last"
) -> DataFrame:
    """Drop duplicate lines and return ``(doc_id, n_lines, n_dropped, text)`` for every document.

    A null or empty text counts as one empty line. If all lines are dropped, the text becomes empty.

    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ``doc_id`` and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    docs = texts(docs)
    bitmaps = hint_shuffle_hash(build_keep_bitmaps(docs, min_chars, min_docs, keep_in))
    return docs.join(bitmaps, "doc_id", "left").select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.zeroifnull("n_dropped").alias("n_dropped"),
        apply_keep_bitmap(F.col("text"), F.col("bitmap")).alias("text"),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line = F.col("line")
    # lower() is much faster, but it also changes letters outside A-Z, so use it only on ASCII.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, _UPPER, _LOWER)
    )
    return (
        docs.select(
            "doc_id",
            F.posexplode_outer(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
        .filter(F.length(line) >= min_chars)
        .select("doc_id", "position", key.alias("key"))
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .drop("key")
    )


def _salt_skewed_hashes(lines: DataFrame) -> DataFrame:
    """Add a salt column, ``stripe``, for hashes with more rows than an average partition.

    For a given hash, all rows of a document get the same salt. ``stripe`` is null for other hashes.
    """
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    rows_per_partition = lines.count() / n_partitions
    # Safe to broadcast: fewer than n_partitions hashes can exceed the average partition size.
    skewed_hashes = (
        lines.groupBy("high").count().filter(F.col("count") > rows_per_partition)
    )
    n_salts = F.ceil(F.col("count") * 4 / max(rows_per_partition, 1))
    return (
        lines.join(F.broadcast(skewed_hashes), "high", "left")
        .withColumn("stripe", F.pmod(F.xxhash64("doc_id"), n_salts))
        .drop("count")
    )


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    """Encode the ``(doc_id, position)`` of dropped lines as one bitmap per document."""
    blocks = F.col("words")

    def encode_entry(block: Column, index: Column) -> Column:
        previous_block_id = F.coalesce(F.get(blocks, index - 1).word, F.lit(-1))
        return F.struct(block.word - previous_block_id - 1, F.bitwise_not(block.gone))

    return (
        dropped_lines.groupBy("doc_id", F.shiftright("position", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("gone"))
        .groupBy("doc_id")
        .agg(
            F.sum(F.bit_count("gone")).alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", "gone"))).alias("words"),
        )
        .select(
            "doc_id",
            "n_dropped",
            F.transform(blocks, encode_entry).cast(_BITMAP_TYPE).alias("bitmap"),
        )
    )
