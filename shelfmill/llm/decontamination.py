"""Detect benchmark passages in training documents by winnowing, using only built-in functions.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Both sides hash their word n-grams and keep the minimum hash in each sliding
window. Identical passages select the same hash at the same position, so joining on fingerprints has
no false negatives. Each match is then expanded to a full passage and verified by exact lookup. Even
when many passages share a fingerprint, as with templated questions, a match is expanded only once
for each position that the fingerprint can have in a passage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmill.llm.expressions import ascii_lower, index_range, let
from shelfmill.llm.lookups import can_broadcast, broadcast_if_small, row_key
from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import JoinSide, join_side
from shelfmill.sources.scratch import materialised

# Java matches ``\w`` by table lookup, much faster than ranges. Underscores become spaces first.
_WORD_PATTERN = r"[\w\x80-\x{10FFFF}]+"
# A packed hash (the ``mark`` column) stores its position in the low bits, so ties break leftmost.
_POSITION_MASK = (1 << 30) - 1
# The bitmap filter for large benchmarks has one 64-bit bucket per hash prefix of this many bits.
_BITMAP_FILTER_BITS = 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_length: int = 10,
    ngram_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the words in each document that are part of a benchmark passage.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are sequences of ASCII letters,
    digits and non-ASCII characters; matching is case-insensitive for A-Z. A passage is any
    ``passage_length`` consecutive words of an item, or the whole item if it is shorter.

    Returns the id, ``n_words``, sorted ``hit_words`` (zero-based positions), and the sorted,
    distinct ``item_ids`` of matched passages. Null and empty texts have no words in either input.
    Items with a null id still match but are omitted from ``item_ids``. There is one output row per
    input row, including null ids and duplicate rows. No other columns are read.
    """
    matches = _find_passage_matches(
        documents, benchmark, passage_length, ngram_size, id_column, text_column
    )
    positions = when(
        col("item_ids").isNotNull(), index_range(col("start"), col("stop"))
    )
    per_document = matches.groupBy("row_key", "n_words").agg(
        count_if("is_roll_call").cast("int").alias("copies"),
        _sorted_union(positions).alias("hit_words"),
        _sorted_union(col("item_ids")).alias("item_ids"),
    )
    with_duplicates = per_document.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    doc_id = col("row_key.id").alias(id_column)
    return with_duplicates.select(doc_id, "n_words", "hit_words", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_length: int = 10,
    ngram_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    matches = _find_passage_matches(
        documents, benchmark, passage_length, ngram_size, id_column, text_column
    )
    contaminated_keys = broadcast_if_small(
        materialised(matches.filter("NOT is_roll_call").select("row_key").distinct())
    )
    keyed_df = documents.select(
        struct("*").alias("row"), row_key(id_column, text_column).alias("row_key")
    )
    return keyed_df.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def winnow(words: Column, ngram_size: int, window: int) -> Column:
    """Return the distinct minimum packed hashes over sliding windows of ``window`` n-grams."""

    def min_per_window(hashes: Column) -> Column:
        starts = index_range(0, size(hashes) - window + 1)
        return transform(
            starts, lambda start: _min_of_columns(_ngram_at(hashes, start, window))
        )

    positions = index_range(0, size(words) - ngram_size + 1)
    hashes = transform(
        positions, lambda pos: _pack_hash_and_position(words, pos, ngram_size)
    )
    return array_distinct(let(hashes, min_per_window))


def _find_passage_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_length: int,
    ngram_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per passage occurrence, plus a sentinel (``is_roll_call``) per document."""
    if not 1 <= ngram_size <= passage_length:
        raise ValueError("gram_words must lie between 1 and passage_words")
    passages = materialised(_extract_benchmark_passages(benchmark, passage_length))
    window_sizes = _compute_window_sizes(passages, ngram_size)
    index = _index(passages, window_sizes, ngram_size)
    row_weight = 2 + size("item_ids") + octet_length(array_join("passage", "")) / 100
    use_broadcast = can_broadcast(passages, weight=row_weight)

    tokenized_df = documents.select(
        row_key(id_column, text_column).alias("row_key"),
        _tokenize(text_column).alias("words"),
    )
    fingerprints = _extract_fingerprints(tokenized_df, window_sizes, passage_length)
    probe_df = (
        fingerprints if use_broadcast else _prefilter_by_bitmap(fingerprints, index)
    )
    candidates = _extract_candidate_passages(
        join_side(
            probe_df,
            JoinSide(index, "fingerprint", "left", use_broadcast),
            ["row_key", "place"],
        )
    )
    passage_lookup = JoinSide(passages, "passage", "left", use_broadcast)
    joined_df = join_side(
        candidates if use_broadcast else materialised(candidates),
        passage_lookup,
        ["row_key", "start"],
    )
    return joined_df.filter("is_roll_call OR item_ids IS NOT NULL").drop("passage")


def _extract_fingerprints(
    tokenized_df: DataFrame, window_sizes: dict[int, int], passage_length: int
) -> DataFrame:
    """Return each document's fingerprints with context words, plus a non-matching sentinel row."""
    hashes = [winnow(col("words"), n, window) for n, window in window_sizes.items()]
    sentinel = array(lit(None).cast("long"))
    sentinel_fingerprint = xxhash64("row_key").bitwiseOR(1)
    hashed_df = tokenized_df.withColumn("marks", concat(sentinel, *hashes))
    position = col("mark").bitwiseAND(_POSITION_MASK).cast("int")
    context_start = greatest(position - max(window_sizes.values()) + 1, lit(0))
    return hashed_df.withColumn("mark", explode_outer("marks")).select(
        "row_key",
        size("words").cast("long").alias("n_words"),
        col("mark").isNull().alias("is_roll_call"),
        coalesce(_unpack_fingerprint(col("mark")), sentinel_fingerprint).alias(
            "fingerprint"
        ),
        position.alias("place"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * passage_length).alias("context"),
    )


def _extract_candidate_passages(matches: DataFrame) -> DataFrame:
    """Extract the document's candidate ``passage`` at each fingerprint match."""
    start = col("place") - col("lead")
    offset = greatest(start - col("context_start"), lit(0))
    passage = F.slice("context", offset + 1, col("length"))
    return matches.filter(col("is_roll_call") | (start >= 0)).select(
        "row_key",
        "n_words",
        "is_roll_call",
        passage.alias("passage"),
        start.alias("start"),
        (start + size(passage)).alias("stop"),
    )


def _prefilter_by_bitmap(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Use a fixed-size bitmap to drop most fingerprints not in the index before the shuffle."""
    bucket_expr = f"shiftrightunsigned(fingerprint, {64 - _BITMAP_FILTER_BITS}) AS cell"
    bit_expr = f"int(shiftrightunsigned(fingerprint, {58 - _BITMAP_FILTER_BITS}) & 63)"
    bitmap = summarise(index, [bucket_expr], bits=f"bit_or(shiftleft(1L, {bit_expr}))")
    joined_df = fingerprints.selectExpr("*", bucket_expr).join(
        broadcast(bitmap), "cell", "left"
    )
    return materialised(
        joined_df.filter(f"is_roll_call OR getbit(bits, {bit_expr}) = 1").drop(
            "cell", "bits"
        )
    )


def _extract_benchmark_passages(benchmark: DataFrame, passage_length: int) -> DataFrame:
    """Return each distinct ``passage`` with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    last_start = greatest(size("words") - passage_length + 1, lit(1))
    return (
        items.withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", "start", passage_length).alias("passage"))
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )


def _compute_window_sizes(passages: DataFrame, ngram_size: int) -> dict[int, int]:
    """Map each n-gram size in use to the largest window that fits all of its passages.

    A passage with fewer than ``ngram_size`` words is treated as a single, shorter n-gram.
    """
    effective_size = least(size("passage"), lit(ngram_size))
    min_lengths = passages.groupBy(effective_size).agg(F.min(size("passage"))).collect()
    return {n: min_length - n + 1 for n, min_length in min_lengths} or {ngram_size: 1}


def _index(
    passages: DataFrame, window_sizes: dict[int, int], ngram_size: int
) -> DataFrame:
    """Index passages by first-window ``fingerprint``, its offset (``lead``) and passage length."""
    effective_size = least(size("passage"), lit(ngram_size))
    first_hashes = [
        when(effective_size == n, get(winnow(col("passage"), n, window), 0))
        for n, window in window_sizes.items()
    ]
    entries = passages.withColumn("mark", coalesce(*first_hashes)).select(
        _unpack_fingerprint(col("mark")).alias("fingerprint"),
        col("mark").bitwiseAND(_POSITION_MASK).cast("int").alias("lead"),
        size("passage").alias("length"),
    )
    return entries.distinct()


def _tokenize(text_column: str) -> Column:
    text = replace(coalesce(col(text_column), lit("")), lit("_"), lit(" "))
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def _ngram_at(values: Column, start: Column, length: int) -> list[Column]:
    return [values[start], *(values[start + offset] for offset in range(1, length))]


def _min_of_columns(columns: list[Column]) -> Column:
    return least(*columns) if len(columns) > 1 else columns[0]


def _pack_hash_and_position(words: Column, position: Column, ngram_size: int) -> Column:
    return _unpack_fingerprint(
        xxhash64(*_ngram_at(words, position, ngram_size))
    ).bitwiseOR(position.cast("long"))


def _unpack_fingerprint(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(~_POSITION_MASK)


def _sorted_union(arrays: Column) -> Column:
    return array_sort(array_distinct(flatten(collect_set(arrays))))
