"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard similarity.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH band are
compared by their odd sketches, and each resulting connected component forms a candidate group. Full
shingle sets are loaded and compared only within those groups. No step enumerates all pairs in a
group; see ``linking``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from raceform.llm.batches import make_text_udf
from raceform.llm.linking import find_spanning_edges
from raceform.llm.sketches import (
    SKETCH_WORDS,
    Banding,
    estimate_similarity,
    min_similarity_estimate,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
)
from raceform.llm.tables import (
    document_key,
    materialize_with_shuffle_cleanup,
    select_keyed_texts,
)
from raceform.operators.components import connected_components
from raceform.operators.joins import join_on, look_up
from raceform.operators.keyed import keep_first
from raceform.sources.scratch import materialize

_SUMMARY_SCHEMA = (
    "struct<n_shingles: long, digest: binary, bands: array<long>, sketch: binary>"
)
_SUMMARY_SLICE_BYTES = 1 << 19
# Nominal shingles per document, used to convert the block size from documents to shingles.
_SHINGLES_PER_MEMBER = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets reach a Jaccard similarity of ``threshold``.

    Each shingle has ``shingle_words`` words. ``miss_chance`` bounds the LSH false negative rate for
    pairs exactly at the threshold; the rate is far lower for more similar pairs. Each task compares
    blocks of about ``block_members`` documents at a time. Block size does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-5
    block_members: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )

    def summarize(self, texts: pa.Array) -> pa.Array:
        offsets, shingles = shingle_sets(texts, self.shingle_words)
        signatures = minhash_signatures(offsets, shingles)
        row_offsets = np.arange(len(offsets))
        banding = Banding.for_threshold(self.threshold, self.miss_chance)
        bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        digests = [xxhash.xxh3_128_digest(shingles[start:end]) for start, end in bounds]
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            bands=to_list_array(
                row_offsets * banding.bands, banding.keys(signatures).ravel()
            ),
            sketch=to_binary_array(
                row_offsets * SKETCH_WORDS, odd_sketches(signatures).ravel()
            ),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*shingle_sets(texts, self.shingle_words))

    def by_sketch(self, payloads: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        sketches = unpack_binary_array(payloads, np.uint64)[1].reshape(-1, SKETCH_WORDS)
        cutoff = min_similarity_estimate(self.threshold)
        return (
            lambda row, others: estimate_similarity(sketches[row], sketches[others])
            >= cutoff
        )

    def by_full_set(
        self, payloads: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        offsets, shingles = unpack_binary_array(payloads, np.uint64)
        codes = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        sizes = np.diff(offsets)
        ratio = Fraction(self.threshold).limit_denominator()

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            in_set = np.zeros(len(codes), bool)
            in_set[codes[offsets[row] : offsets[row + 1]]] = True
            matches = in_set[codes[concat_ranges(offsets[others], sizes[others])]]
            intersection = np.add.reduceat(
                matches, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[others] - intersection
            return intersection * ratio.denominator >= union * ratio.numerator

        return is_similar


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs(doc_id, text)`` to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component) and
    ``kept`` (whether that is the row's own ID).

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    size yields one shingle; a null or blank text yields none and matches nothing. A row with a null
    ID can still connect other rows, but is kept only if all IDs in its component are null. Rows that
    share an ID are evaluated by their own text, and identical rows get the same result. Empty input
    produces empty output.
    """
    components = _assign_components(docs, config)
    return components.select(
        F.col("doc.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component from ``near_duplicate_components``.

    The row with the smallest ID is kept, with ties broken by hash.
    """
    retained = _assign_components(docs, config).filter("kept")
    singleton_key = F.when(F.isnull("root"), F.col("doc"))
    retained_keys = (
        retained.groupBy("root", singleton_key)
        .agg(F.min("doc").alias("doc"))
        .select("doc")
    )
    keyed_rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = keep_first(
        keyed_rows.withColumn("rest", tiebreaker), ["doc"], ["rest"]
    )
    return deduplicated.join(retained_keys, "doc", "left_semi").select("row.*")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)

    def build_components() -> DataFrame:
        summarize_udf = make_text_udf(
            config.summarize, _SUMMARY_SCHEMA, _SUMMARY_SLICE_BYTES
        )
        summaries = texts.select("doc", summarize_udf("text").alias("summary"))
        summaries = materialize(
            summaries.select(
                "doc", "summary.*", F.monotonically_increasing_id().alias("node")
            )
        )
        unique_sets = materialize(
            summaries.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("node").alias("node"), F.min("doc.id").alias("first_id"))
        )
        nodes = summaries.join(unique_sets, "node", "left_semi")
        roots = _verify_candidate_groups(
            _find_candidate_groups(nodes, config), texts, config
        )
        unique_sets = unique_sets.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        component_ids = unique_sets.groupBy("root").agg(
            F.min("first_id").alias("smallest")
        )
        labelled_sets = look_up(unique_sets, component_ids, ["root"]).select(
            "digest", "root", "smallest"
        )
        return (
            look_up(summaries, labelled_sets, ["digest"])
            .withColumn("component_id", F.coalesce("smallest", "doc.id"))
            .withColumn("kept", F.col("doc.id").eqNullSafe(F.col("component_id")))
            .select("doc", "n_shingles", "root", "component_id", "kept")
        )

    return materialize_with_shuffle_cleanup(docs.sparkSession, build_components)


def _find_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``doc``, ``centrality`` and ``group`` for nodes with matching sketches."""
    node_bands = materialize(nodes.select("node", "bands"))
    node_bands = node_bands.select("node", F.explode("bands").alias("band"))
    # Key each bucket by a hash of its members to merge the many buckets with identical members.
    buckets = node_bands.groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    candidates = materialize(
        join_on(node_bands, buckets.filter(F.col("size") > 1), ["band"], "inner")
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"), F.sum("size").alias("centrality"))
        .join(nodes.select("node", "doc", F.col("sketch").alias("payload")), "node")
    )
    members = candidates.withColumn("group", F.explode("groups")).withColumn(
        "weight", F.lit(1)
    )
    edges = find_spanning_edges(
        members.drop("groups", "doc"), config.by_sketch, config.block_members
    )
    roots = connected_components(edges)
    node_groups = roots.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("root").alias("group")
    )
    return node_groups.distinct().join(
        candidates.select("node", "doc", "centrality"), "node"
    )


def _verify_candidate_groups(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for nodes connected to a lower node by exact similarity."""
    with_text = keep_first(texts.join(candidates, "doc"), ["node"], ["group"])
    members = materialize(
        with_text.withColumn(
            "payload", make_text_udf(config.full_sets, "binary")("text")
        )
        .withColumn(
            "weight", F.greatest(F.length("payload") / 8, F.lit(_SHINGLES_PER_MEMBER))
        )
        .drop("doc", "text")
    )
    block_weight = config.block_members * _SHINGLES_PER_MEMBER
    return connected_components(
        find_spanning_edges(members, config.by_full_set, block_weight)
    )
