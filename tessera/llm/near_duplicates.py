"""Exact Jaccard join of documents on word n-grams, as groups of linked documents.

Two documents link when enough of their shingles (distinct five-word windows)
agree.  Candidates meet in tiles: documents that share one of the shingles
that a link must share, in the size band in which a link is possible.  Each
carries a bitmap of its shingles; the bits in which two bitmaps differ bound
their overlap from above, and only pairs within reach of the threshold are
decided by intersecting the sorted shingle arrays.

Large groups of copies stay cheap without losing a link:

* equal shingle sets are one document from the start;
* in a first round each document is checked against its closest neighbour of
  a tile only, which connects most of every group with few comparisons;
* in the second round a tile names the documents that may still link into
  another group, and which groups those are, but no pairs;
* the shingle arrays of these few documents then meet, once per cluster of
  groups that may belong together, and only links that join two groups leave.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import slices
from tessera.llm.hashing import NOT_BLANK, mix, normalize, window_hashes, word_hashes
from tessera.llm.storage import bitmap, in_bitmap, stored
from tessera.operators.components import connected_components
from tessera.session import Scratch

SHINGLE = 5
THRESHOLD = 80  # per cent of the union

# Shingles that documents of one batch share are common, up to the MOST_COMMON
# most frequent ones.  They come last in the order that picks a document's keys,
# which keeps tiles small and has no effect on the result.
MOST_COMMON = 1 << 21
FIRST_KEYS = 4
# Documents and shingles compared in one place; larger tiles are split.
TILE = 4_096
TILE_SHINGLES = 1 << 22
BITS_PER_SHINGLE = 2
MOST_BITS = 1 << 17


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each whole text.

    A text of fewer words than a shingle has its whole word sequence as one.
    """
    normal = [normalize(t, NOT_BLANK) for t in texts]
    words, offsets = word_hashes(normal)
    words = words[:, 0]
    windows = window_hashes(words, range(SHINGLE))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        n = end - start
        if n >= SHINGLE:
            yield np.unique(windows[start : end - SHINGLE + 1])
        elif n:
            yield window_hashes(np.append(words[start:end], np.uint64(n)), range(n + 1))
        else:
            yield windows[:0]


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap in which every shingle flips one bit, as wide as the set is large."""
    bits = min(MOST_BITS, max(64, 1 << math.ceil(math.log2(max(1, BITS_PER_SHINGLE * len(shingles))))))
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def close_pairs(sizes: np.ndarray, signatures: Sequence[bytes], percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each document, the smaller ones whose overlap may reach the threshold.

    ``sizes`` must ascend.  Yields a position, the positions before it that
    its size band and the bit counts leave, and the bounds of their overlaps.
    """
    widths = np.fromiter((len(s) // 8 for s in signatures), np.int64, len(signatures))
    bands = []
    for width in np.unique(widths):
        start, end = np.searchsorted(widths, [width, width + 1])
        rows = np.frombuffer(b"".join(signatures[start:end]), dtype=np.uint64).reshape(-1, width)
        bands.append((int(width), int(start), int(end), rows))
    least = np.searchsorted(sizes, -(-sizes * percent // 100))
    for i in range(1, len(sizes)):
        own = np.frombuffer(signatures[i], dtype=np.uint64)
        found, bounds = [], []
        for width, start, end, rows in bands:
            a, b = max(int(least[i]), start), min(i, end)
            if a >= b:
                continue
            differ = np.bitwise_count(rows[a - start : b - start] ^ _folded(own, width)).sum(axis=1, dtype=np.int64)
            both = sizes[a:b] + sizes[i]
            most = (both - differ) // 2
            near = np.flatnonzero(most * (100 + percent) >= percent * both)
            found.append(near + a)
            bounds.append(most[near])
        if found:
            yield i, np.concatenate(found), np.concatenate(bounds)


def _tiles(scratch: Scratch, members: DataFrame, all_pairs: bool) -> DataFrame:
    """Arrays of the members of every key, about ``TILE`` and ``TILE_SHINGLES`` at most from each of two blocks.

    Keys with more members are dealt into blocks.  With ``all_pairs`` there is
    a tile for each pair of blocks, so that every two members meet once.
    """
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("n") / TILE_SHINGLES)).cast("int")
    large = scratch.table(members.groupBy("key").agg(parts.alias("blocks")).where("blocks > 1"))
    dealt = members.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    if all_pairs:
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    else:
        dealt = dealt.withColumn("other", F.col("block"))
    tile = (F.col("key"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    fields = [c for c in members.columns if c != "key"]
    gathered = dealt.groupBy(*tile).agg(F.collect_list(F.struct(*fields, "block")).alias("m"))
    return gathered.where(F.size("m") > 1).select("first", "second", *[F.col(f"m.{c}").alias(c) for c in (*fields, "block")])


def _ordered(tile: tuple, *columns: str) -> tuple[np.ndarray, ...]:
    """Columns of a tile by ascending size of the sets."""
    order = np.argsort(tile.n, kind="stable")
    return tuple(getattr(tile, c)[order] for c in columns)


def _nearest(scratch: Scratch, tiles: DataFrame, id_type: str, percent: int) -> DataFrame:
    """Each tile member with the smaller set most like its own, as candidate pairs ``a, b``."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = [], []
            for tile in batch.itertuples(index=False):
                ids, sizes, signatures = _ordered(tile, "id", "n", "signature")
                for i, near, most in close_pairs(sizes, signatures, percent):
                    if len(near):
                        left.append(ids[i])
                        right.append(ids[near[np.argmax(most / (sizes[near] + sizes[i] - most))]])
            yield pd.DataFrame({"a": left, "b": right}).drop_duplicates()  # the same two meet in many tiles

    found = tiles.mapInPandas(pairs, f"a {id_type}, b {id_type}")
    return scratch.table(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())


def _between_groups(tile: tuple, sizes: np.ndarray, signatures: Sequence[bytes], block: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Close pairs that this tile is to compare: those of two blocks only if it holds two."""
    for i, near, most in close_pairs(sizes, signatures, percent):
        if tile.first != tile.second:
            met = block[near] != block[i]
            near, most = near[met], most[met]
        yield i, near, most


def _open_members(scratch: Scratch, tiles: DataFrame, id_type: str, percent: int) -> DataFrame:
    """Members that may link into another group, each with its group and one of the groups around it."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for tile in batch.itertuples(index=False):
                ids, sizes, signatures, block, groups = _ordered(tile, "id", "n", "signature", "block", "component")
                names, own = np.unique(groups, return_inverse=True)
                joined, is_open = np.arange(len(names)), np.zeros(len(ids), dtype=bool)
                for i, near, _ in _between_groups(tile, sizes, signatures, block, percent):
                    near = near[own[near] != own[i]]
                    if len(near):
                        is_open[i] = is_open[near] = True
                        joined[np.isin(joined, joined[own[near]])] = joined[own[i]]
                out.append(pd.DataFrame({"id": ids[is_open], "component": groups[is_open], "around": names[joined[own[is_open]]]}))
            if out:
                yield pd.concat(out).drop_duplicates()

    return scratch.table(tiles.mapInPandas(members, f"id {id_type}, component {id_type}, around {id_type}").distinct())


def _group_links(scratch: Scratch, tiles: DataFrame, id_type: str, percent: int) -> DataFrame:
    """Pairs ``a, b`` of groups that a link joins, decided by exact intersection; never more than a tile has members."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = [], []
            for tile in batch.itertuples(index=False):
                sizes, sets, block, groups = _ordered(tile, "n", "shingles", "block", "component")
                own = np.unique(groups, return_inverse=True)[1]
                signatures = [signature(x.view(np.uint64)) for x in sets]
                for i, near, most in _between_groups(tile, sizes, signatures, block, percent):
                    for j in near[np.argsort(-most / (sizes[near] + sizes[i] - most), kind="stable")]:
                        if own[j] != own[i] and _are_linked(sets[i], sets[j], percent):
                            left.append(groups[i])
                            right.append(groups[j])
                            own[own == own[j]] = own[i]
            yield pd.DataFrame({"a": left, "b": right})

    return scratch.table(tiles.mapInPandas(links, f"a {id_type}, b {id_type}"))


def _are_linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _shingles(docs: DataFrame, ids: DataFrame, id_type: str) -> DataFrame:
    """``id, shingles`` of the documents ``ids``, whose texts alone are read again in full."""
    wanted = bitmap(ids, F.xxhash64("id"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch[in_bitmap(wanted, batch["place"].to_numpy(np.int64).view(np.uint64))]
            texts = rows["text"].tolist()
            for s in slices(texts):
                found = [x.view(np.int64) for x in shingle_sets(texts[s])]
                yield pd.DataFrame({"id": rows["id"].iloc[s], "shingles": found})

    found = docs.select("id", "text", F.xxhash64("id").alias("place")).mapInPandas(sets, f"id {id_type}, shingles array<long>")
    return found.join(ids, "id", "left_semi")


def _linked(scratch: Scratch, pairs: DataFrame, docs: DataFrame, id_type: str, percent: int) -> DataFrame:
    """The pairs whose shingle sets overlap enough, by exact intersection."""

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_are_linked(x, y, percent) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.loc[keep, ["a", "b"]]

    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    found = scratch.table(_shingles(docs, ends, id_type))
    x = found.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = found.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    links = scratch.table(pairs.join(x, "a").join(y, "b").mapInPandas(decide, f"a {id_type}, b {id_type}"))
    scratch.drop(found)
    return links


def _summaries(scratch: Scratch, docs: DataFrame, id_type: str, percent: int) -> DataFrame:
    """Per document its set's size and digest, its keys, and its bitmap."""

    def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            # The bitmap uses fewer than 32 bits of a hash, so the upper half will do.
            upper = [(x >> np.uint64(32)).astype(np.uint32) for s in slices(texts) for x in shingle_sets(texts[s])]
            shingles = np.concatenate([np.empty(0, np.uint32), *upper])
            del upper
            shingles.sort()
            again, times = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
            yield pd.DataFrame({"shingle": (again.astype(np.uint64) << np.uint64(32)).view(np.int64), "times": times})

    found = docs.select("text").mapInPandas(common, "shingle long, times long")
    found = scratch.table(found.groupBy("shingle").agg(F.sum("times").alias("times")))
    surplus = 1 - MOST_COMMON / max(MOST_COMMON, found.count())
    limit = found.agg(F.percentile_approx("times", surplus)).first()[0] or 0
    often = bitmap(found.where(F.col("times") >= limit), "shingle")

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for s in slices(texts):
                rows = []
                for x in shingle_sets(texts[s]):
                    last = in_bitmap(often, x)
                    # A link shares at least ``percent`` of either set, so it shares one of these.
                    n_keys = len(x) - -(-len(x) * percent // 100) + 1 if len(x) else 0
                    keys = np.concatenate([x[~last], x[last]])[:n_keys]
                    digest = np.array([x.sum(dtype=np.uint64), mix(x ^ np.uint64(SHINGLE)).sum(dtype=np.uint64)]).view(np.int64)
                    rows.append((len(x), digest[0], digest[1], keys.view(np.int64), signature(x)))
                out = pd.DataFrame(rows, columns=["n", "d1", "d2", "keys", "signature"])
                out.insert(0, "id", batch["id"].iloc[s].to_numpy())
                yield out

    schema = f"id {id_type}, n long, d1 long, d2 long, keys array<long>, signature binary"
    return scratch.table(docs.mapInPandas(summarize, schema))


def _keys_in(sets: DataFrame, id_type: str, some: np.ndarray) -> DataFrame:
    """``id, n, shingle`` for every key that may be in a bitmap."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = np.repeat(np.arange(len(batch)), batch["keys"].map(len).to_numpy())
            own = np.concatenate([*batch["keys"], np.empty(0, np.int64)])
            kept = in_bitmap(some, own.view(np.uint64))
            yield batch.drop(columns="keys").iloc[row[kept]].assign(shingle=own[kept])

    return sets.mapInPandas(keep, f"id {id_type}, n long, shingle long")


def _shared_tiles(scratch: Scratch, sets: DataFrame, keys: Column, groups: DataFrame | None, id_type: str, percent: int) -> DataFrame:
    """Members of the tiles that hold more than one group: ``key, id, n, component, signature``.

    Only ids travel until it is known which tiles are needed.  Sizes of linked
    sets differ by less than one band, so each set is put into its own band of
    a shingle and the next.
    """
    shared = scratch.table(sets.select(F.explode(keys).alias("shingle")).groupBy("shingle").count().where("count > 1").select("shingle"))
    # The bitmap spares most rows the way to the join, which alone decides.
    found = _keys_in(sets.select("id", "n", keys.alias("keys")), id_type, bitmap(shared, "shingle")).join(shared, "shingle", "left_semi")
    width = math.log(100 / percent) * (1 + 1e-9) if percent < 100 else math.log(2)
    band = F.floor(F.log("n") / width)
    placed = found.select("id", "n", F.explode(F.array(F.xxhash64("shingle", band), F.xxhash64("shingle", band + 1))).alias("key"))
    if groups is None:
        placed = placed.withColumn("component", F.col("id"))
    else:
        placed = placed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = scratch.table(placed)
    several = (F.min("component").alias("low"), F.max("component").alias("high"))
    tiles = placed.groupBy("key").agg(*several, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
    # The shingles of one passage lie in the same documents: one of their tiles is enough.
    wanted = scratch.table(tiles.where("low <> high").groupBy("n", "who").agg(F.min("key").alias("key")).select("key"))
    members = scratch.table(placed.join(wanted, "key", "left_semi").join(sets.select("id", "n", "signature"), ["id", "n"]))
    scratch.drop(placed, shared)
    return members


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = THRESHOLD) -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that links lead to, the row's own
    included.  Texts without words link with nothing.  Rows that share a key
    are one node, whatever their texts; a null key gets the smallest key of
    the rows with the same shingles and groups no others.  Other columns are
    ignored; an empty table gives no rows.
    """
    id_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    named = rows.where("id is not null")
    scratch = Scratch(docs.sparkSession, "near-copies")
    full = _summaries(scratch, rows, id_type, percent)
    narrow = full.select("id", "n", "d1", "d2")
    names = scratch.table(narrow.where("id is not null and n > 0").groupBy("d1", "d2").agg(F.min("id").alias("name")))
    all_sets = scratch.table(narrow.join(names, ["d1", "d2"], "left").select("id", "n", F.when(F.col("n") > 0, F.col("name")).alias("name")))
    wide = full.where("id is not null and n > 0").join(names.withColumnRenamed("name", "id"), ["id", "d1", "d2"], "left_semi")
    # A repeated row has the same set under the same id; an id may also have several sets.
    unique = scratch.table(wide.dropDuplicates(["id", "d1", "d2"]).select("id", "n", "keys", "signature"))
    scratch.drop(full)
    by_id = all_sets.where("name is not null").groupBy("id").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a <> b")
    same_id = scratch.table(all_sets.join(by_id.select("id", "a"), "id").select("a", F.col("name").alias("b")).distinct())

    near = _shared_tiles(scratch, unique, F.slice("keys", 1, FIRST_KEYS), None, id_type, percent)
    pairs = _nearest(scratch, _tiles(scratch, near, all_pairs=False), id_type, percent)
    scratch.drop(near)
    groups = scratch.table(_components(_linked(scratch, pairs, named, id_type, percent).unionByName(same_id)))

    rest = _shared_tiles(scratch, unique, F.col("keys"), groups, id_type, percent)
    scratch.drop(unique)
    doubtful = _open_members(scratch, _tiles(scratch, rest, all_pairs=True), id_type, percent)
    scratch.drop(rest)
    clusters = _components(doubtful.select(F.col("component").alias("a"), F.col("around").alias("b"))).toDF("component", "key")
    members = doubtful.select("id", "component").distinct().join(clusters, "component")
    members = members.join(_shingles(named, doubtful.select("id"), id_type), "id").withColumn("n", F.size("shingles").cast("long"))
    members = scratch.table(members)
    joined = _components(_group_links(scratch, _tiles(scratch, members, all_pairs=True), id_type, percent)).toDF("component", "whole")
    scratch.drop(members)

    whole = groups.join(joined, "component", "full").select(F.coalesce("id", "component").alias("name"), F.coalesce("whole", "component").alias("component"))
    labels = scratch.table(whole)
    own = F.coalesce("component", "name", "id")
    return all_sets.join(labels, "name", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = THRESHOLD) -> DataFrame:
    """One row of every group of near copies: the one with the smallest key.

    Of rows that share a key one stays, that of the least text digest.  Rows
    without a key go if their text stands elsewhere; one of each text stays.
    Texts without words are no copies of others with another key.  All columns
    are kept as they are; an empty table stays empty.
    """
    content = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    groups = near_duplicate_groups(docs.select(key, text), key, text, percent)
    copies = stored(groups.where((F.col("n_shingles") > 0) & (F.col(key) != F.col("component_id"))).select(key).distinct(), "near-copies")
    repeated = stored(docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    named = docs.where(F.col(key).isNotNull()).join(copies, key, "left_anti")

    def one_of(rows: DataFrame, by: Column) -> DataFrame:
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
        return rows.groupBy(by.alias("group")).agg(F.min_by(row, content).alias("row"))

    single = named.join(repeated, key, "left_anti").select(docs.columns)
    several = one_of(named.join(repeated, key, "left_semi"), F.col(key)).select("row.*")
    unnamed = one_of(docs.where(F.col(key).isNull()), content)
    elsewhere = docs.where(F.col(key).isNotNull()).select(content.alias("group"))
    return single.unionByName(several).unionByName(unnamed.join(elsewhere, "group", "left_anti").select("row.*"))
