"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, each used as the key of a hash table. Two fingerprints
within the maximum Hamming distance differ by at most ``distance // segments`` bits in some segment,
so probing all keys within that radius finds every match (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from odograph.functions.kernels import lowest_linked_nodes
from odograph.llm.rows import TEXT_KEY, pack_documents, unpack_rows, join_results
from odograph.llm.tasks import limit_arrow_batch_size
from odograph.operators.graphs import connected_components, relabel_nodes
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import save

HASH_SEED = 42
# Skewed buckets are split into pages of about this many fingerprints, each joined separately.
PAGE_SIZE = 256

_SHINGLES_PER_BATCH = 65_536


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is labelled with its smallest id. More ``segments`` mean fewer probes but larger
    buckets, and do not affect the result. Null and empty texts have fingerprint zero and are
    matched normally; long texts are not truncated. Duplicate rows are preserved. ``component_id``
    is null only if all ids in the component are null. Other columns are ignored.
    """
    packed_df = pack_documents(docs, id_col, text_col)
    groups_df = _assign_components(packed_df, shingle_words, max_distance, segments)
    return groups_df.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each ``simhash_groups`` component, with all columns.

    Rows tied for the smallest id are all kept, as are rows with a null id.
    """
    packed_df = pack_documents(docs, id_col, text_col)
    groups_df = _assign_components(packed_df, shingle_words, max_distance, segments)
    duplicates_df = groups_df.filter(F.col("id") > F.col("component_id")).select(
        *TEXT_KEY, "component_id"
    )
    return unpack_rows(
        join_results(packed_df, save(duplicates_df.distinct())).filter(
            F.isnull("component_id")
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text with too few words is a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges connecting fingerprints within ``max_distance`` of each other.

    The ``fingerprint`` values must be distinct. Matches are reduced to a spanning forest within
    each batch, so a dense cluster never produces all of its pairwise edges.
    """
    if not 2 <= segments <= 64 or max_distance < 0:
        raise ValueError(
            "there must be 2 to 64 segments, and the distance cannot be negative"
        )
    bit_ranges = list(pairwise(64 * i // segments for i in range(segments + 1)))
    fingerprint_col = F.col("fingerprint")
    keys = (
        F.shiftright(fingerprint_col, low).bitwiseAND(2 ** (high - low) - 1)
        for low, high in bit_ranges
    )
    entries_df = fingerprints_df.select(
        fingerprint_col, F.posexplode(F.array(*keys)).alias("segment", "key")
    )

    bucket_cols = ["segment", "key"]
    page_counts = save(
        entries_df.groupBy(*bucket_cols).agg(
            F.ceil(F.count("*") / PAGE_SIZE).alias("pages")
        )
    )
    index_df = (
        lookup_join(entries_df, page_counts, bucket_cols)
        .groupBy(*bucket_cols, F.pmod(F.xxhash64("fingerprint"), "pages").alias("page"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    # Only probe equal or smaller keys, so each pair of buckets is compared once.
    flip_masks = F.array(
        *(
            _bit_flip_masks(high - low, max_distance // segments)
            for low, high in bit_ranges
        )
    )
    probe_key = F.col("key").bitwiseXOR(F.col("flip"))
    probes_df = (
        entries_df.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
        .filter(probe_key <= F.col("key"))
        .select("fingerprint", "segment", probe_key.alias("key"))
    )
    pages = F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    page_probes_df = lookup_join(probes_df, page_counts, bucket_cols).withColumn(
        "page", pages
    )
    candidates_df = page_probes_df.join(index_df, [*bucket_cols, "page"]).select(
        "fingerprint", "members"
    )
    forest_df = candidates_df.mapInArrow(
        partial(_build_spanning_forest, max_distance), "src long, dst long"
    )
    # A retried task may pick a different forest. Checkpoint before shuffling so that edges from
    # different attempts are never mixed.
    return save(forest_df).rows.distinct()


def _assign_components(
    packed_df: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    limit_arrow_batch_size(packed_df.sparkSession)
    fingerprint_col = fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint")
    fingerprints_df = save(packed_df.select(*TEXT_KEY, fingerprint_col)).rows
    distinct_df = save(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    ).rows

    edges_df = find_hamming_edges(distinct_df, max_distance, segments)
    components = connected_components(edges_df.withColumn("place", F.col("dst")))

    def with_component(df: DataFrame) -> DataFrame:
        return relabel_nodes(
            df.withColumn("component", F.col("fingerprint")), components, "component"
        )

    component_ids_df = (
        with_component(distinct_df)
        .groupBy("component")
        .agg(F.min("id").alias("component_id"))
    )
    return lookup_join(with_component(fingerprints_df), component_ids_df, ["component"])


def _bit_flip_masks(width: int, radius: int) -> Column:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(width), n)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    return F.from_json(F.lit(str(masks)), "array<long>")


def _build_spanning_forest(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["members"].flatten().to_numpy()
        queries = (
            batch["fingerprint"]
            .to_numpy()
            .repeat(batch["members"].value_lengths().to_numpy())
        )
        distances = np.bitwise_count((queries ^ candidates).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        edges = pa.record_batch({"src": queries[is_match], "dst": candidates[is_match]})
        for forest in lowest_linked_nodes([edges]):
            is_edge = forest["node"].to_numpy() != forest["component"].to_numpy()
            yield forest.filter(is_edge).rename_columns(["src", "dst"])
