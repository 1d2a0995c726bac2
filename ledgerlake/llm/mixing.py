"""Mix sources to target weights, split exactly over output shards.

A source's documents are put in a random but repeatable order and laid end to
end, up to twice.  The mix takes the words from the start up to the source's
target; the document that lies across it is taken if that ends nearer the target.
Documents are never cut.  That stretch consists of blocks of equal length.  The number of blocks of each source that an output shard gets
comes from a splitting tree: each node draws half of its blocks at random
without replacement, which is a multivariate hypergeometric draw, until each
leaf holds one shard's quotas.  A source's blocks are then permuted and handed
out in that order, so that shards are disjoint.

Everything is built from DataFrame expressions.  Only tables with one row per
source and slice of its order are held together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import stored
from ledgerlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
# An output shard holds about half this many words to this many, at any size of the mix.
SHARD_WORDS = 1 << 23
BLOCKS_PER_SHARD = 64
# Of very many shards each gets fewer blocks, but at least one, since all blocks are dealt out together.
MAX_BLOCKS = 1 << 20
SLICES = 1024
SEED = 20
_WORD = r"[^\x20\x09-\x0D]+"


def measure(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
            keep_rows: bool = True, seed: int = SEED) -> DataFrame:
    """Each document with its number of words and its place in its source's order.

    The document itself stays in the struct ``row`` (with ``keep_rows=False``
    only its id), so its column names cannot clash with the ones added.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    return docs.select(
        F.struct(*([F.col(f"`{c}`") for c in docs.columns] if keep_rows else [F.col(id_col)])).alias("row"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        F.shiftrightunsigned(place, 64 - SLICES.bit_length() + 1).cast("int").alias("slice"))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            repeats: int = MAX_REPEATS) -> DataFrame:
    """The target words of each source, from its ``source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating.  A
    target stops at ``repeats`` times its source's size and the rest is shared
    out again by weight, which ends at one common level per unit of weight: the
    largest that follows from taking the first sources, ordered by how soon they
    are full, as full.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("n", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    full = repeats * F.col("source_size").cast("double")
    ranked = (ranked.withColumn("weight", weight).withColumn("full", full)
              .withColumn("goal", share * F.sum("source_size").over(everything)))
    order = everything.orderBy(F.col("full") / F.col("weight"), "n")
    level = ((F.col("goal") - F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("full", F.col("weight") * F.col("level")).alias("target")))


def split_blocks(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """For each ``source`` the shard of each of its ``blocks``, as an array in block order.

    ``shards`` is a power of two.  Each level of the tree orders a node's blocks
    at random and gives the first half to the left child.
    """
    nodes = quotas.agg(F.flatten(F.collect_list(F.expr("array_repeat(named_struct('source', source), int(blocks))")))
                       .alias("held")).select(F.lit(0).alias("node"), "held")
    for _ in range(shards.bit_length() - 1):
        mixed = nodes.select("node", F.expr(
            f"transform(array_sort(transform(held, (x, i) -> struct(xxhash64({seed}, node, i) as draw, i, x.source))), "
            "x -> named_struct('source', x.source))").alias("held"))
        # An odd block goes left or right by the node's own draw.
        half = f"int((size(held) + pmod(xxhash64({seed}, node), 2)) div 2)"
        nodes = mixed.select(F.explode(F.expr(
            f"array(struct(2 * node as node, slice(held, 1, {half}) as held), "
            f"struct(2 * node + 1 as node, slice(held, {half} + 1, size(held)) as held))")).alias("x")).select("x.*")
    leaves = nodes.select("node", F.explode("held").alias("x")).groupBy("x.source").agg(
        F.array_sort(F.collect_list("node")).alias("shards"))
    permuted = (f"transform(array_sort(transform(array_sort(transform(shards, (s, i) -> struct(xxhash64({seed}, source, i) "
                "as draw, i as block))), (x, i) -> struct(x.block, shards[i] as shard))), x -> x.shard)")
    return leaves.select("source", F.expr(permuted).alias("shards"))


def mix(measured: DataFrame, shards: int | None = None, blocks_per_shard: int = BLOCKS_PER_SHARD, seed: int = SEED,
        **shares) -> tuple[DataFrame, int]:
    """Add ``source_size``, ``target`` and ``pieces`` to measured documents; also returns the number of shards.

    ``pieces`` holds a struct (``shard``, ``words``) for each time the document is
    taken, always whole.  A document without words is never taken.  The number of
    shards is a power of two and follows from the sum of all targets if not given.
    Repeated rows count each.
    """
    slices = measured.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sources = stored(targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), **shares), "mix-sources")
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    shards = shards or 1 << max(int(total) // SHARD_WORDS, 0).bit_length()
    block = max(1, math.ceil(total / (shards * max(1, min(blocks_per_shard, MAX_BLOCKS // shards)))))
    sources = (sources.withColumn("block", F.lit(block)).withColumn("goal", F.round("target").cast("long"))
               .withColumn("blocks", F.ceil(F.col("goal") / F.col("block"))))
    split = split_blocks(sources.where("blocks > 0").select("source", "blocks"), shards, seed)
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    first = "int((start + {lap} * source_size) div block)"
    plan = (slices.withColumn("start", before).alias("a")
            .join(sources.alias("b"), F.expr("a.source <=> b.source"))
            .join(split.alias("c"), F.expr("a.source <=> c.source"), "left")
            .select("a.source", "slice", "start", "source_size", "target", "goal", "block",
                    # Only the blocks that this slice reaches, for each lap over the source.
                    *[F.expr(f"slice(coalesce(c.shards, array()), {first.format(lap=lap)} + 1, int(words div block) + 2)")
                      .alias(f"lap{lap}") for lap in range(MAX_REPEATS)]))
    within = Window.partitionBy("source", "slice").orderBy("place", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = measured.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    pieces = []
    for lap in range(MAX_REPEATS):
        at = f"(p.start + offset + {lap} * source_size)"
        pieces.append(f"named_struct('shard', get(lap{lap}, int({at} div block - (p.start + {lap} * source_size) div block)), "
                      f"'words', if(2 * {at} + m.size <= 2 * goal, m.size, 0L))")
    mixed = placed.alias("m").join(plan.alias("p"), F.expr("m.source <=> p.source AND m.slice = p.slice")).select(
        "m.row", "m.source", "m.size", "m.place", "source_size", "target",
        F.expr(f"filter(array({', '.join(pieces)}), x -> x.words > 0)").alias("pieces"))
    return mixed, shards


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text", seed: int = SEED) -> DataFrame:
    """The mix itself: each taken document once per time it is taken, always whole.

    Adds ``mix_shard`` and ``mix_words`` to the columns of ``docs``, or replaces those
    of an earlier mix; each shard lies in one partition, in random order.
    """
    docs = docs.drop("mix_shard", "mix_words")
    mixed, shards = mix(measure(docs, id_col, source_col, text_col, seed=seed), seed=seed)
    drawn = F.xxhash64(F.lit(seed), "lap", "place")
    return (mixed.select("row", "place", F.posexplode("pieces").alias("lap", "piece")).repartitionById(shards, F.col("piece.shard"))
            .sortWithinPartitions(drawn)
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns], F.col("piece.shard").alias("mix_shard"),
                    F.col("piece.words").alias("mix_words")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words taken from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs, keep_rows=False), "mix-sizes")
    return mix(measured)[0].select("row.doc_id", "size", "source_size", "target",
                                F.aggregate("pieces", F.lit(0).cast("long"), lambda a, x: a + x.words).alias("taken"))
