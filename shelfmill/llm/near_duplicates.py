"""Near-duplicate document detection using b-bit MinHash.

1. Sketch every text in one scan and pick one representative per distinct shingle set.
2. Compare representatives that share an LSH band by the bit counts of their signatures, and collect
   candidate pairs into groups. Boilerplate creates large buckets of otherwise dissimilar texts;
   their members are compared only if they share a rare shingle, which loses no matches.
3. Re-read only the candidates and verify matches against their full shingle sets.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, struct

from shelfmill.llm.arrays import apply_in_chunks
from shelfmill.llm.linking import find_spanning_edges
from shelfmill.llm.lookups import broadcast_if_small, join_groups, row_key
from shelfmill.llm.minhash import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, BitMinHash
from shelfmill.llm.rare_tokens import groups_by_rare_tokens
from shelfmill.operators.components import connected_components
from shelfmill.operators.frames import summarise
from shelfmill.sources.scratch import materialised, materialise_and_clean_up

_DEFAULT_METHOD = BitMinHash()
# When sizing blocks of full shingle sets, this many shingles count as one block member.
_SHINGLES_PER_MEMBER = 512


def find_near_duplicates(
    documents: DataFrame,
    method: BitMinHash = _DEFAULT_METHOD,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = 1024,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, and A-Z is case-insensitive. A text shorter than a shingle
    is treated as one shingle. Documents match if their similarity meets the method's threshold.
    Each connected component is identified by its minimum id, which is the document kept. Every
    match is verified on the 64-bit hashes of all shingles. The false negative rate for pairs
    exactly at the threshold is below 1 in 100,000.

    Null, empty and blank texts have no shingles and never match. Rows with a null id never match
    either; they are kept and have a null component. Each input row produces one output row.
    Different texts sharing an id may cause their components to merge. Only the id and text columns
    are read. Each task compares two blocks of about ``block_members`` members at a time.
    """
    build_components = partial(
        _assign_components, documents, method, id_column, text_column, block_members
    )
    components = materialise_and_clean_up(documents.sparkSession, build_components)
    return components.select(
        col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: BitMinHash = _DEFAULT_METHOD,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = 1024,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    build_components = partial(
        _assign_components, documents, method, id_column, text_column, block_members
    )
    components = materialise_and_clean_up(documents.sparkSession, build_components)
    key_stats = summarise(
        components, ["row_key"], kept="every(kept)", copies="count(*)"
    )
    duplicate_keys = materialised(key_stats.filter("NOT kept OR copies > 1"))
    key = row_key(id_column, text_column).alias("row_key")
    keyed_rows = documents.select(key, struct("*").alias("row"))
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    if not (retained_keys := duplicate_keys.filter("kept")).isEmpty():
        exact_duplicates = keyed_rows.join(
            broadcast_if_small(retained_keys), "row_key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["row_key"]))
    return deduplicated.select("row.*")


def _assign_components(
    documents: DataFrame,
    method: BitMinHash,
    id_column: str,
    text_column: str,
    block_members: int,
) -> DataFrame:
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        row_key(id_column, text_column).alias("row_key"),
        col(text_column).alias("text"),
    )
    sketch = apply_in_chunks(method.sketch, "text", SKETCH_SCHEMA).alias("sketch")
    sketches = materialised(
        texts.select("id", "row_key", sketch).select("id", "row_key", "sketch.*")
    )
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialised(
        summarise(
            sketches.filter(is_eligible),
            ["set_digest"],
            id="min(id)",
            members="count(*)",
            n_shingles="first(n_shingles)",
            signature="first(signature)",
            bands="first(bands)",
        )
    )

    candidates = _find_candidate_groups(texts, representatives, method, block_members)
    full_set = apply_in_chunks(method.full_set, "text", SHINGLE_SET_SCHEMA).alias(
        "full_set"
    )
    candidate_texts = _get_member_texts(candidates, texts)
    full_sets = materialised(
        candidate_texts.select("id", full_set).select("id", "full_set.*").distinct()
    )
    roots = connected_components(
        find_spanning_edges(candidates, full_sets, method.is_similar)
    )

    duplicate_groups = materialised(
        representatives.join(roots, col("id") == col("node"), "left")
        .filter("members > 1 OR root IS NOT NULL")
        .select("set_digest", "members", coalesce("root", "id").alias("root"))
    )
    rows = sketches.drop("signature", "bands")
    rows_with_roots = join_groups(
        rows.filter(is_eligible), duplicate_groups, ["set_digest"], ["id"], "left"
    )
    return (
        rows_with_roots.unionByName(rows.filter(~is_eligible), allowMissingColumns=True)
        .withColumn("component_id", coalesce("root", "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(members.select("id")), "id", "left_semi")


def _find_candidate_groups(
    texts: DataFrame, representatives: DataFrame, method: BitMinHash, block_members: int
) -> DataFrame:
    """Group the shingle sets that may have a match so that no candidate pair spans two groups."""
    block_share = lit(1 / block_members)
    shingles = apply_in_chunks(method.shingles, "text", "array<long>").alias("tokens")

    def regroup_by_rare_shingles(members: DataFrame) -> DataFrame:
        member_shingles = _get_member_texts(members, texts).select("id", shingles)
        return groups_by_rare_tokens(
            member_shingles, method.exact_threshold
        ).withColumn("share", block_share)

    buckets = representatives.select(
        "id", explode("bands").alias("group"), block_share.alias("share")
    )
    edges = find_spanning_edges(
        buckets,
        representatives.select("id", "signature"),
        method.may_be_similar,
        regroup_by_rare_shingles,
    )
    memberships = connected_components(edges).selectExpr(
        "explode(array(node, root)) AS id", "root AS group"
    )
    weight = greatest(col("n_shingles") / _SHINGLES_PER_MEMBER, lit(1))
    return materialised(
        memberships.distinct()
        .join(representatives, "id")
        .select("id", "group", (weight * block_share).alias("share"))
    )
