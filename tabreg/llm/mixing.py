"""Mix sources to target weights.

Each source's documents fall into blocks by a permuting hash. A source is drawn whole as often as its target
holds it, and then as many single blocks as still fit; the rest is filled document by document from the next few. A tree of
multivariate hypergeometric draws splits the block quotas of all sources among the output shards, so that every
shard gets its fair and exact share of each source without any shuffle of the corpus. Only the sizes of sources
and blocks reach the driver, and there are at most about ``MAX_BLOCKS`` of these at any scale. Where that is too few
for all shards, the tree deals blocks to groups of shards, and a hash spreads a group's documents evenly over them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.shared_folder import stored

BLOCK_WORDS = 50_000
MAX_BLOCKS = 50_000
SHARD_WORDS = 2_000_000
MAX_REPEATS = 3
#: Blocks that a leaf of the tree needs on average, so that each gets its share of every larger source.
LEAF_BLOCKS = 40


def target_words(sizes: np.ndarray, weights: np.ndarray, repeats: int = MAX_REPEATS) -> np.ndarray:
    """Share the total size by weight; no target exceeds ``repeats`` times its size, the excess is shared again."""
    sizes, out = sizes.astype(float), np.zeros(len(sizes))
    open_ = sizes > 0
    while open_.any():
        share = weights * (sizes.sum() - out[~open_].sum()) / weights[open_].sum()
        full = open_ & (share > repeats * sizes)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = repeats * sizes[full]
        open_ &= ~full
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by halving the shards again and again."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def shard_groups(words: int, blocks: int, shard_words: int = SHARD_WORDS) -> tuple[int, int]:
    """Leaves of the splitting tree, and shards in each, for so many words in so many drawn blocks."""
    shards = max(1, round(words / shard_words))
    groups = min(shards, max(1, blocks // LEAF_BLOCKS))
    return groups, -(-shards // groups)


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Of a few blocks' documents, those that fill the room, largest first; rows with one id go together."""
    sizes = docs.groupby("doc_id", dropna=False)["size"].sum().reset_index().sort_values(["size", "doc_id"], ascending=[False, True])
    room, chosen = docs["room"].iloc[0], []
    for size in sizes["size"]:
        chosen.append(0 < size <= room)
        room -= size if chosen[-1] else 0
    return sizes[chosen][["doc_id"]].assign(shard=docs["shard"].iloc[0]).astype({"doc_id": "Int64"})


def plan_mixture(docs: DataFrame, seed: int = 11, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``shards``, the output shards that take it.

    Sources in code point order, null last, weigh 1, 2, 3 and so on again. A document is taken 0 to 3 times, and
    always whole. Reruns agree, as all draws follow from the seed, the ids and the sizes.

    Texts without words have size 0 and may be taken at no cost; rows that share an id, null included, share their
    draws. Columns of ``docs`` by these four names are replaced; no rows give no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")
    permuted = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 11) / float(1 << 53)
    sized = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), permuted.alias("u")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()  # a row for each source
    names, sizes = [r[0] for r in sources], np.array([r[1] for r in sources], np.int64)
    targets = target_words(sizes, np.arange(len(sizes)) % 3 + 1)
    n_blocks = np.maximum(1, sizes // max(BLOCK_WORDS, int(sizes.sum()) // MAX_BLOCKS))
    about = docs.sparkSession.createDataFrame([(k, x, int(s), float(t), int(n)) for k, (x, s, t, n) in enumerate(zip(names, sizes, targets, n_blocks))], "k int, __source string, source_size bigint, target double, blocks bigint")
    in_block = lambda df, u: df.join(F.broadcast(about), F.col("source").eqNullSafe(F.col("__source"))).withColumn("block", F.floor(u * F.col("blocks")).cast("int"))

    rng = np.random.default_rng(seed)
    words, largest = {}, {}
    for k, b, n, most in in_block(sized, F.col("u")).groupBy("k", "block").agg(F.sum("size"), F.max("size")).collect():  # MAX_BLOCKS or so
        words[k, b], largest[k, b] = n, most
    draws, partial = [], {}
    for k, (n, t) in enumerate(zip(n_blocks, targets)):
        copies, room = (int(t // sizes[k]), t % sizes[k]) if sizes[k] else (0, 0)
        draws.append([b for b in range(n) for _ in range(copies)])
        too_large = []
        for b in rng.permutation(n).tolist():
            if words.get((k, b), 0) > room:
                too_large.append(b)
                continue
            draws[-1].append(b)
            room -= words.get((k, b), 0)
        sure, some = 0, []
        for b in too_large:  # until they fill the room even if the largest document of each doesn't fit
            if sure >= room:
                break
            some.append(b)
            sure += words[k, b] - largest[k, b]
        partial[k] = (some, float(room))
    shards, parts = shard_groups(int(sizes.sum()), sum(map(len, draws)), shard_words)
    quotas = split_quotas(np.array([len(x) for x in draws], np.int64), shards, rng) if draws else np.zeros((0, 0), int)
    taken: dict[tuple[int, int], list[int]] = {}
    for k, blocks in enumerate(draws):
        for b, shard in zip(rng.permutation(blocks).tolist(), np.repeat(np.arange(shards), quotas[:, k]).tolist()):
            taken.setdefault((k, int(b)), []).append(shard)
    spark = docs.sparkSession
    taken = spark.createDataFrame([(k, b, s) for (k, b), s in taken.items()], "k int, block int, in_block array<int>")
    rooms = spark.createDataFrame([(k, b, room, shard) for k, (some, room) in partial.items() for shard in [int(rng.integers(shards))] for b in some], "k int, block int, room double, shard int")
    single = in_block(sized, F.col("u")).join(F.broadcast(rooms), ["k", "block"]).select("k", "doc_id", "size", "room", "shard")
    single = single.groupBy("k").applyInPandas(_fill, "doc_id bigint, shard int").select(F.col("doc_id").alias("__id"), "shard")

    new = ("size", "source_size", "target", "shards")
    own = [c for c in docs.columns if c not in new]
    rows = docs.select(F.struct(*own).alias("__row"), F.col("doc_id").cast("bigint").alias("__doc"), F.col("source").cast("string").alias("source"), size.alias("size"), permuted.alias("u"))
    rows = in_block(rows, F.col("u")).join(F.broadcast(taken), ["k", "block"], "left").join(single, F.col("__doc").eqNullSafe(F.col("__id")), "left")
    drawn = F.concat(F.coalesce("in_block", F.array().cast("array<int>")), F.when(F.col("shard").isNotNull(), F.array("shard")).otherwise(F.array().cast("array<int>")))
    if parts > 1:
        drawn = F.transform(drawn, lambda group, copy: (group * parts + F.pmod(F.xxhash64(F.lit(seed), F.col("__doc"), copy), F.lit(parts))).cast("int"))
    return rows.select("__row.*", "size", "source_size", "target", drawn.alias("shards"))


def mixed_documents(docs: DataFrame, seed: int = 11, places: bool = False) -> DataFrame:
    """The mixture itself: a row for each time a document is taken, dealt to its shard and shuffled there.

    With ``places``, columns ``shard`` and ``place`` keep that order for when the rows are written and read again;
    they replace columns of ``docs`` by these names.
    """
    own = [c for c in docs.columns if not places or c not in ("shard", "place")]
    rows = plan_mixture(docs, seed).select(F.struct(*own).alias("__row"), F.posexplode("shards").alias("__copy", "__shard"))
    rows = rows.withColumn("__order", F.xxhash64(F.lit(seed), "__copy", "__row.doc_id"))
    return rows.repartition("__shard").sortWithinPartitions("__shard", "__order").select("__row.*", *([F.col("__shard").alias("shard"), F.col("__order").alias("place")] if places else []))
