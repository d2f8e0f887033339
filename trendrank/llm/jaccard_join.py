"""Find all near-duplicate documents with a grouped prefix join on word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
distinct shingles, or by a single shingle if it is shorter than the shingle width. Two documents
are linked when their Jaccard similarity meets the threshold. There are no false negatives; the
only approximation is that shingles are compared by 55-bit hashes.

1. Tokens are sorted by ascending frequency, so similar sets must overlap in a short prefix.
2. Identical sets are deduplicated into one *member*, and members with the same prefix and size
   form a *group* (Bouros et al., "Spatio-textual similarity joins", 2012).
3. Groups are self-joined on prefix tokens with length, position and count filters. Groups sharing
   a frequent token are joined as a single *cell*; every other group is its own cell.
4. Candidate pairs are expanded to their members, in *blocks* of bounded size. A task verifies two
   blocks with a matrix product and emits link counts and a spanning forest instead of the pairs.

For each large cell, a *core* is computed first, whose members need no pairwise comparison. When
counting links, the core is a clique of sets so close to one centre that they must all be linked.
When only connected components are needed, it is the largest component found by comparing each
block with a few others.

Aggregates are materialized before being joined back, because Spark only applies skew join
optimization between two plain shuffles.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.llm.batches import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from trendrank.llm.cliques import find_clique_members, find_centres
from trendrank.llm.components import connected_components
from trendrank.llm.corpus import select_id_and_text, read_corpus, unique_column_name
from trendrank.llm.shingles import count_shingles
from trendrank.llm.verification import LINK_SCHEMA, MIN_WEIGHT, verify_blocks
from trendrank.operators.joins import broadcast_if_small
from trendrank.sources.scratch import materialize

# Groups are merged into a cell when more than this many share a prefix token.
POPULAR_GROUPS = 16

# Target number of shingles per block.
BLOCK_SHINGLES = 131_072

# Above this many blocks per cell, finding the core costs fewer comparisons than it can save.
LARGE_CELL_BLOCKS = 8


@dataclass(frozen=True)
class Similarity:
    """Shingle ``width`` in words and Jaccard similarity threshold in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def prefix_length(self, size: int) -> int:
        """Return the standard prefix filter length, extended by ``witnesses - 1`` tokens."""
        min_overlap = -(-self.percent * size // 100)
        return size - min_overlap + min(3 + size // 100, min_overlap)

    def witnesses(self, size: Column) -> Column:
        """Return the minimum prefix overlap with any linked set of equal or greater size.

        Requiring several tokens instead of one prunes pairs that share a rare phrase by chance.
        """
        return F.least(3 + F.floor(size / 100), F.ceil(self.percent * size / 100))


def link_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts
    its links to other rows. Texts are not truncated. A null text or one with no words has an empty
    set and no links. The threshold is inclusive. Rows with null or duplicate ids are processed
    normally, but ``component_id`` is null only if every id in the component is. Other columns are
    ignored, and empty input returns no rows.

    Exact duplicates add negligible cost, and a cluster of near duplicates has linear cost even
    though every link is counted. Only texts that differ from the cluster's centre by more than
    half the allowed distance are compared with the whole cluster, block by block.
    """
    return _build_linked_rows(
        docs, similarity, block_shingles, count_links=True
    ).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Ties on id are broken deterministically by text, and duplicate rows are kept once. Rows with no
    words have no links, so they are all kept.

    Texts known to be in the same component are not compared further, so a cluster of near
    duplicates has linear cost. Only its outliers are compared with the whole cluster.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    linked = _build_linked_rows(
        docs, similarity, block_shingles, count_links=False
    ).filter("n_links > 0")
    key_counts = linked.groupBy(
        F.col("key").alias(key_col), F.expr("key = first").alias(keep_col)
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )
    n_duplicate_keys, n_repeated = duplicate_keys.agg(
        F.count("*"), F.count_if(keep_col)
    ).first()

    keyed = docs.withColumn(key_col, _row_key())
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys, n_duplicate_keys), key_col, "left_anti"
    )
    if n_repeated:
        repeated = keyed.join(
            broadcast_if_small(duplicate_keys.filter(keep_col), n_repeated),
            key_col,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity on three-word shingles."""
    return link_near_duplicates(
        read_corpus(spark, data_dir), Similarity(width=3, percent=90)
    )


def _row_key() -> Column:
    """Build a composite key from id and text hash that sorts by id with nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(doc_id, F.coalesce("text", F.lit("")))
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash.alias("hash")
    )


def _build_linked_rows(
    docs: DataFrame, similarity: Similarity, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, set size, link count and its component's minimum key (``first``).

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    texts = select_id_and_text(docs).select(_row_key().alias("key"), "text")
    order = docs.sparkSession.sparkContext.broadcast(
        count_shingles(texts, similarity.width)
    )
    signatures = materialize(_compute_signatures(texts, order, similarity))
    members = materialize(
        signatures.filter("size > 0")
        .groupBy("member", "group", "size")
        .agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    )

    postings = materialize(
        _shared_postings(signatures, order.value.first_crowded, similarity)
    )
    cells = materialize(_assign_frequent_token_cells(postings))
    # A multi-member group needs a self-comparison even if it shares no token with another group.
    multi_member_groups = _with_cell(
        members.groupBy("group").count().filter("count > 1"), cells
    )
    pairs = _candidate_pairs(_with_cell(postings, cells), similarity)
    pairs = materialize(
        pairs.union(multi_member_groups.select("cell", "cell")).distinct()
    )
    verify = partial(_verified, similarity=similarity, block_shingles=block_shingles)
    cell_members = _with_cell(members, cells).withColumn(
        "core", F.lit(None).cast("binary")
    )
    assignments = materialize(_assign_blocks(cell_members, pairs, block_shingles))

    large_cell_members = assignments.filter(F.col("n_blocks") > LARGE_CELL_BLOCKS)
    link_dfs = []
    if not large_cell_members.isEmpty():
        if count_links:
            cores = materialize(
                _find_cores(
                    assignments,
                    _find_cliques(texts, assignments, pairs, order, similarity),
                )
            )
            link_dfs.append(_count_clique_links(cores, members))
        else:
            comparisons = _replicate_to_parent_blocks(
                _with_token_sets(texts, large_cell_members, order)
            )
            partial_components = materialize(_find_components(verify(comparisons)))
            link_dfs.append(
                partial_components.selectExpr(
                    "member", "component AS root", "1L AS n_links"
                )
            )
            cores = _find_cores(large_cell_members, partial_components)
        cell_members = cell_members.drop("core").join(cores, "member", "left")
        assignments = materialize(_assign_blocks(cell_members, pairs, block_shingles))
    link_dfs.append(
        verify(
            _replicate_to_comparison_blocks(
                _with_token_sets(texts, assignments, order), assignments, pairs
            )
        )
    )
    links = reduce(DataFrame.unionByName, link_dfs)

    return signatures.join(
        _summarize_components(members, links), "member", "left"
    ).select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "key").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _compute_signatures(
    texts: DataFrame, order: Broadcast, similarity: Similarity
) -> DataFrame:
    """Compute each row's ``member`` (a digest of its set), ``size``, ``prefix`` and ``group``."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            token_sets = list(order.value.sets(batch["text"]))
            prefixes = [
                tokens[: similarity.prefix_length(len(tokens))] for tokens in token_sets
            ]
            offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "member": [xxhash.xxh3_128_digest(tokens) for tokens in token_sets],
                    "size": [len(tokens) for tokens in token_sets],
                    "prefix": list_array(np.concatenate(prefixes), offsets),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, member binary, size bigint, prefix array<bigint>"
    return map_batches(texts, compute_batch_signatures, schema).withColumn(
        "group", F.xxhash64("size", "prefix")
    )


def _shared_postings(
    signatures: DataFrame, first_hot_token: int, similarity: Similarity
) -> DataFrame:
    """Return postings for prefix tokens shared by multiple groups, with their group counts.

    ``reach`` is the upper bound on a set's overlap when this token is one of its required prefix
    matches. Hot tokens are salted and assumed to be shared without being counted.
    """
    size = F.col("size")
    groups = signatures.select("group", "size", "prefix").distinct()
    postings = groups.select(
        "group", "size", F.posexplode("prefix").alias("position", "token")
    )
    is_hot_token = F.col("token") >= first_hot_token
    salted = postings.withColumn("salt", F.when(is_hot_token, F.col("group")))
    group_count = F.count("*").over(Window.partitionBy("token", "salt"))
    return salted.select(
        "token",
        "group",
        "size",
        (size - F.col("position") + similarity.witnesses(size) - 1).alias("reach"),
        F.when(is_hot_token, 2**62).otherwise(group_count).alias("n_groups"),
    ).filter("n_groups > 1")


def _assign_frequent_token_cells(postings: DataFrame) -> DataFrame:
    """Assign each group with frequent tokens to the ``cell`` of its most frequent token."""
    frequent_postings = postings.filter(F.col("n_groups") > POPULAR_GROUPS)
    cell = F.struct("n_groups", (-F.col("token")).alias("id"))
    return frequent_postings.groupBy("group").agg(F.max(cell).alias("cell"))


def _with_cell(rows: DataFrame, cells: DataFrame) -> DataFrame:
    singleton_cell = F.struct(
        F.lit(1).cast("bigint").alias("n_groups"), F.col("group").alias("id")
    )
    return rows.join(cells, "group", "left").withColumn(
        "cell", F.coalesce("cell", singleton_cell)
    )


def _candidate_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each ``cell`` with every candidate ``host`` cell of equal or higher token frequency."""
    cell_postings = postings.groupBy("token", "cell").agg(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.max("reach").alias("reach"),
        F.count("*").alias("groups"),
    )
    percent = similarity.percent
    join_condition = F.expr(
        f"""a.token = b.token AND (a.cell < b.cell OR a.cell = b.cell AND a.groups + b.groups > 2)
        AND 100 * a.most >= {percent} * b.least AND 100 * b.most >= {percent} * a.least
        AND {100 + percent} * least(a.reach, b.reach) >= {percent} * (a.least + b.least)"""
    )
    return (
        cell_postings.alias("a")
        .join(cell_postings.alias("b"), join_condition)
        .groupBy("a.cell", F.col("b.cell").alias("host"))
        .agg(
            F.count("*").alias("found"),
            F.min(F.least("a.least", "b.least")).alias("size"),
        )
        .filter(F.col("found") >= similarity.witnesses(F.col("size")))
        .select("cell", "host")
    )


def _assign_blocks(
    members: DataFrame, pairs: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition the members of each cell in a candidate pair into blocks.

    A cell's first ``n_blocks`` blocks hold its non-core members, and the rest hold its ``core``.
    """
    candidate_cells = pairs.select(
        F.explode(F.array("cell", "host")).alias("cell")
    ).distinct()
    in_core = F.isnotnull("core")
    member_hash = F.xxhash64("member")

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.greatest("size", F.lit(MIN_WEIGHT))).otherwise(0)
        return F.ceil(F.sum(weight) / block_shingles)

    block_counts = members.groupBy("cell").agg(
        count_blocks(~in_core).alias("n_blocks"),
        count_blocks(in_core).alias("n_core_blocks"),
    )
    core_block = F.col("n_blocks") + F.pmod(member_hash, "n_core_blocks")
    return members.join(
        materialize(block_counts.join(candidate_cells, "cell")), "cell"
    ).select(
        F.col("first.hash").alias("row"),
        "member",
        "copies",
        "cell",
        "core",
        "n_blocks",
        F.when(in_core, core_block)
        .otherwise(F.pmod(member_hash, "n_blocks"))
        .alias("block"),
    )


def _find_cores(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of each cell's largest component, with its id as their ``core``."""
    labelled = materialize(
        assignments.select("member", "cell").join(components, "member")
    )
    sizes = labelled.groupBy("cell", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("component")
    cores = labelled.join(
        materialize(sizes.groupBy("cell").agg(largest)), ["cell", "component"]
    )
    return cores.selectExpr("member", "component AS core")


def _find_cliques(
    texts: DataFrame,
    assignments: DataFrame,
    pairs: DataFrame,
    order: Broadcast,
    similarity: Similarity,
) -> DataFrame:
    """Label each ``member`` with the ``component`` of every large-cell centre it is close to.

    A cluster may span several cells, so each cell is checked against its most frequent large host
    as well as itself. The centre is computed from a cell's first block, which is a random sample.
    """
    is_large = F.col("n_blocks") > LARGE_CELL_BLOCKS
    hosts = materialize(
        assignments.filter(is_large).selectExpr("cell AS host").distinct()
    )
    self_host = F.max(F.when(F.col("host") == F.col("cell"), F.col("host")))
    candidate_hosts = F.array_compact(
        F.array_distinct(F.array(F.max("host"), self_host))
    )
    hosts_by_cell = materialize(
        pairs.join(hosts, "host").groupBy("cell").agg(candidate_hosts.alias("hosts"))
    )
    token_sets = materialize(
        _with_token_sets(texts, assignments.join(hosts_by_cell, "cell"), order)
    )

    sample = token_sets.filter(is_large & (F.col("block") == 0)).withColumnRenamed(
        "cell", "host"
    )
    blocks = token_sets.select(
        "cell", "block", F.explode("hosts").alias("host")
    ).distinct()
    centres = blocks.join(materialize(find_centres(sample)), "host")
    # Force a sort-merge join: near duplicates compress so well that Spark could broadcast too much.
    with_centres = token_sets.join(centres.hint("merge"), ["cell", "block"])
    # Deduplicate, since two cells in the same cluster can have the same centre.
    return materialize(find_clique_members(with_centres, similarity.percent).distinct())


def _count_clique_links(cliques: DataFrame, members: DataFrame) -> DataFrame:
    """Count links from each ``member`` to all copies of the other members in its ``core``."""
    with_copies = materialize(
        cliques.join(members.select("member", "copies"), "member")
    )
    totals = materialize(
        with_copies.groupBy("core").agg(F.sum("copies").alias("total"))
    )
    with_totals = with_copies.join(totals, "core")
    return with_totals.selectExpr("member", "core AS root", "total - copies AS n_links")


def _with_token_sets(
    texts: DataFrame, assignments: DataFrame, order: Broadcast
) -> DataFrame:
    """Add each assigned member's ``tokens``. Recomputing a few sets is cheaper than storing all."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            token_sets = [
                tokens.tobytes() for tokens in order.value.sets(batch["text"])
            ]
            digests = pa.array(map(xxhash.xxh3_128_digest, token_sets), pa.binary())
            with_tokens = batch.drop_columns("text").append_column(
                "tokens", pa.array(token_sets, pa.binary())
            )
            # Filter out row hash collisions by checking the set digest.
            yield with_tokens.filter(pc.equal(digests, batch["member"]))

    lookup = broadcast_if_small(assignments, assignments.count())
    rows = (
        texts.select(F.col("key.hash").alias("row"), "text")
        .join(lookup, "row")
        .distinct()
    )
    return map_batches(
        rows, shingle_batches, f"{rows.drop('text').schema.toDDL()}, tokens binary"
    )


def _replicate_to_comparison_blocks(
    token_sets: DataFrame, assignments: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Replicate each set to its own block and, as a probe (``visits``), to its candidate blocks.

    Within a cell only later blocks are probed, so each pair of members is compared at most once.
    Probes use their source block number as a salt (``lane``), and the target block is replicated
    for each salt, so a comparison group holds at most one block from any probing cell. Blocks of
    the same core are never compared.
    """
    blocks = assignments.select("cell", "block", "core").distinct()
    hosts = blocks.groupBy(F.col("cell").alias("host")).agg(
        F.expr("max(core) AS host_core"),
        F.expr("max(block) AS last_block"),
        F.expr("max(if(core IS NULL, block, -1)) AS last_outside"),
    )
    probe_blocks = (
        blocks.join(pairs.join(hosts, "host"), "cell")
        .selectExpr("*", "if(cell = host, block + 1, 0) AS first", "true AS visits")
        .selectExpr("*", "if(core = host_core, last_outside, last_block) AS last")
        .filter("first <= last")
    )
    max_salts = probe_blocks.groupBy(F.col("host").alias("cell")).agg(
        F.expr("max(block) AS outside_lanes"),
        F.expr("max(if(core = host_core, 0, block)) AS core_lanes"),
    )
    target_blocks = blocks.join(max_salts, "cell", "left").selectExpr(
        "cell",
        "block",
        "cell AS host",
        "false AS visits",
        "if(core IS NULL, outside_lanes, core_lanes) AS lanes",
    )
    return (
        token_sets.join(
            target_blocks.unionByName(
                probe_blocks.drop("core"), allowMissingColumns=True
            ),
            ["cell", "block"],
        )
        .selectExpr(
            "*", "explode(if(visits, sequence(first, last), array(block))) AS at"
        )
        .selectExpr(
            "*", "explode(if(visits, array(block), sequence(0, nvl(lanes, 0)))) AS lane"
        )
    )


def _replicate_to_parent_blocks(token_sets: DataFrame) -> DataFrame:
    """Replicate each set to its own block and that block's parent in a 4-ary tree over the cell."""
    target_blocks_expr = "explode(array_distinct(array(block, block div 4))) AS at"
    replicated = token_sets.selectExpr(
        "*", "cell AS host", "0 AS lane", target_blocks_expr
    )
    return replicated.withColumn("visits", F.col("at") != F.col("block"))


def _verified(
    meetings: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Repartition sets by comparison group, verify them and materialize the resulting links."""
    partition_cols = ("host", "at", "lane")
    in_core = F.isnotnull("core").alias("in_core")
    rows = meetings.select(
        *partition_cols, "visits", in_core, "member", "copies", "tokens"
    )
    partitioned = rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "visits"
    )
    verify = partial(
        verify_blocks, percent=similarity.percent, block_shingles=block_shingles
    )
    return materialize(map_batches(partitioned, verify, LINK_SCHEMA))


def _find_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each linked ``member``."""
    edges = links.filter("member != root").selectExpr("member AS a", "root AS b")
    return connected_components(edges).withColumnRenamed("node", "member")


def _summarize_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked member's minimum component key (``first``) and ``n_links`` per copy."""
    components = _find_components(links)
    link_counts = links.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    labelled = materialize(
        members.join(
            components.join(link_counts, "member"), "member", "left"
        ).selectExpr(
            "member",
            "first",
            "coalesce(component, member) AS component",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    ).filter("n_links > 0")
    min_keys = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("first"))
    )
    return labelled.drop("first").join(min_keys, "component").drop("component")
