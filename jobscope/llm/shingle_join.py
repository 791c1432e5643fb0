"""Exact similarity join on word shingles by token-combination prefixes.

Two texts link if their shingle sets have a Jaccard similarity of 0.8 or
more.  The job finds the groups that links connect, without ever listing the
pairs inside a group:

1. Texts with equal sets are one node, named by the set's digest.
2. A node most of whose shingles occur nowhere else can link with nothing and
   is left out.  Only a fixed part of the hash space has to be counted.
3. The others are indexed under signatures of their prefix: a rare shingle
   is a signature by itself, frequent ones only in pairs, for which the
   prefix reaches further.  Linked nodes always share a signature.
4. In each signature's list, members are first verified against one leader.
   Pairs that are still in different groups are then verified inside the tasks,
   which pass on only the links that join groups: rows grow with the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.arrow import ROWS_AT_ONCE, map_column
from jobscope.llm.joins import computed
from jobscope.llm.shingles import mix, shingle_sets
from jobscope.session import stored, use_checkpoint_root
from jobscope.sources.tables import read_table

#: Part of the hash space, in 256ths, in which shingles are counted to leave out loners.
COUNTED = 80
#: How often the remaining nodes are tested again, by all their shingles.
LONER_ROUNDS = 2
#: Shingles counted in one group of the loner test.
COUNTED_AT_ONCE = 500_000
#: Nodes of one signature's list that meet at once, and signature rows in a task.
LISTED_AT_ONCE = 2_000
ROWS_LISTED_AT_ONCE = 20_000
#: Sets that one set is held against at once.
PAIRS_AT_ONCE = 256
#: A shingle in the prefixes of more nodes than this is frequent.
FREQUENT = 50
#: Most frequent shingles sent to every executor (8 bytes each); the limit above rises with the data to keep to it.
FREQUENT_SHINGLES = 1_000_000


def _unlike(n: int) -> int:
    """Most of a set's n shingles that a linked set can lack."""
    return n // 5


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least 0.8."""
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common > 0 and 100 * common >= 80 * (len(both) - common)


def describe_sets(df: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The ``keep`` columns, ``n_shingles`` and the ``number`` that names each text's set (null if empty)."""

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = list(shingle_sets(texts.to_pylist()))
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array([_number(_digest(s)) if len(s) else None for s in sets], pa.int64())]

        return compute

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("number", T.LongType())]
    return map_column(df, text, keep, fields, start)


def _digest(s: np.ndarray) -> bytes:
    return hashlib.blake2b(s.tobytes(), digest_size=16).digest()


def _number(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _numbered_sets(part: pa.RecordBatch) -> dict[int, np.ndarray]:
    """Sets by number; ``part`` holds texts, or numbers and stored sets."""
    if part.num_columns == 1:
        return {_number(_digest(s)): s for s in shingle_sets(part.column(0).to_pylist()) if len(s)}
    return {number: np.frombuffer(s.as_py(), np.uint64) for number, s in zip(part.column(0).to_pylist(), part.column(1))}


def possible_partners(df: DataFrame, total: int, counted: int) -> DataFrame:
    """``number`` of the sets that share enough shingles with others to link.

    ``spare`` says how many more than needed they share.

    ``df`` has one column with texts, or a number and a stored set.  ``total``
    is the number of shingles in all sets; those in ``counted`` 256ths of the
    hash space are looked at.  A linked set lacks at
    most a fifth of a node's shingles, wherever they lie in the hash space.
    So a node is left out if more than that many of its shingles in the
    counted part occur in no other set.  Each task settles shingles that
    several of its sets hold at once and sends on one witness for them, so
    that common passages don't pile up.  A rare collision of shortened hashes
    keeps a node too many, never too few.
    """
    buckets = max(16, -(-total * counted // 256 // COUNTED_AT_ONCE))
    top = counted << 56
    width = top // buckets + 1
    short = np.uint64(max(0, width.bit_length() - 32))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * ROWS_AT_ONCE):
                sets = _numbered_sets(batch.slice(at, 4 * ROWS_AT_ONCE))
                sets = {number: (s[: np.searchsorted(s, np.uint64(min(top, 2**64 - 1)))], len(s)) for number, s in sets.items()}
                if not sets:
                    continue
                nodes = np.fromiter(sets, np.int64, len(sets))
                needed = np.array([len(part) - _unlike(n) for part, n in sets.values()], np.int64)
                shingles = np.concatenate([part for part, _ in sets.values()])
                owners = np.repeat(np.arange(len(nodes)), [len(part) for part, _ in sets.values()])
                order = np.argsort(shingles)
                shingles, owners = shingles[order], owners[order]
                first = _firsts(shingles)
                times = np.diff(first, append=len(shingles))
                needed -= np.bincount(owners[np.repeat(times > 1, times)], minlength=len(nodes))
                sent, senders, single = shingles[first], nodes[owners[first]], (times == 1).astype(np.int8)
                cuts = np.searchsorted(sent, np.array([min(b * width, 2**64 - 1) for b in range(buckets)] + [min(top, 2**64 - 1)], np.uint64))
                rows = [(int(abs(nodes[0])) % buckets, None, nodes.tobytes(), needed.tobytes())]
                for b in range(buckets):
                    if cuts[b] < cuts[b + 1]:
                        part = slice(cuts[b], cuts[b + 1])
                        low = ((sent[part] - np.uint64(b * width)) >> short).astype(np.uint32)
                        rows.append((b, low.tobytes(), senders[part].tobytes(), single[part].tobytes()))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "shingles", "nodes", "counts"])

    def settle(block: pd.DataFrame) -> pd.DataFrame:
        needs = block[block["shingles"].isna()]
        parts = block[block["shingles"].notna()]
        number = np.concatenate([np.frombuffer(x, np.int64) for x in [*needs["nodes"], b""]])
        needed = np.concatenate([np.frombuffer(x, np.int64) for x in [*needs["counts"], b""]])
        out = [pd.DataFrame({"number": number, "needed": needed, "found": 0})]
        if len(parts):
            shingles, nodes, single = (np.concatenate([np.frombuffer(x, kind) for x in parts[c]]) for c, kind in (("shingles", np.uint32), ("nodes", np.int64), ("counts", np.int8)))
            order = np.argsort(shingles)
            shingles, nodes, single = shingles[order], nodes[order], single[order]
            first = _firsts(shingles)
            shared = np.minimum.reduceat(nodes, first) != np.maximum.reduceat(nodes, first)
            shared |= np.minimum.reduceat(single, first) == 0  # a witness stands for several sets
            who, found = np.unique(nodes[np.repeat(shared, np.diff(first, append=len(shingles))) & (single == 1)], return_counts=True)
            out.append(pd.DataFrame({"number": who, "needed": np.iinfo(np.int64).max, "found": found}))
        return pd.concat(out)

    parts = df.mapInArrow(spread, "bucket int, shingles binary, nodes binary, counts binary")
    settled = parts.groupBy("bucket").applyInPandas(settle, "number bigint, needed bigint, found bigint")
    return settled.groupBy("number").agg(F.min("needed").alias("needed"), F.sum("found").alias("found")).where("needed <= found").select("number", (F.col("found") - F.col("needed")).alias("spare"))


def _bands(n: int) -> range:
    """Powers of two that the sizes of sets linked with one of n shingles span."""
    return range((-(-4 * n // 5)).bit_length(), (5 * n // 4).bit_length() + 1)


def signatures(s: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes of the signatures of one set; ``frequent`` is sorted.

    Frequent shingles fall into classes by hash.  A class with k of them in
    the prefix holds k - 1 shingles more than two sets could have in common
    there without sharing a pair.  The prefix ends where these and the rare
    shingles together exceed what a linked set can lack.
    """
    need, out = _unlike(len(s)) + 1, []
    at = np.searchsorted(frequent, s)
    common = np.zeros(len(s), bool)
    inside = at < len(frequent)
    common[inside] = frequent[at[inside]] == s[inside]
    if not common.any():
        return mix(s[:need])
    scrambled = mix(s + np.uint64(1))
    for band in _bands(len(s)):
        classes = max(1, (1 << band) // 8)
        kind = (scrambled % np.uint64(classes)).astype(np.int64)
        adds = ~common
        where = np.flatnonzero(common)
        again = np.ones(len(where), bool)
        again[np.unique(kind[where], return_index=True)[1]] = False
        adds[where[again]] = True
        reach = np.cumsum(adds)
        end = int(np.searchsorted(reach, need)) + 1
        if end > len(s):  # too few in any class: plain prefix, shared with others like it
            out.append(mix(s[:need] ^ np.uint64(band + 1)))
            end = len(s)
        out.append(mix(s[:end][~common[:end]]))
        where = where[where < end]
        order = np.argsort(kind[where], kind="stable")
        members, kinds = s[where][order], kind[where][order]
        step = 1
        while step < len(members) and (same := kinds[step:] == kinds[:-step]).any():
            a, b = members[:-step][same], members[step:][same]
            out.append(mix(np.minimum(a, b) * np.uint64(3) + mix(np.maximum(a, b)) + np.uint64(band)))
            step += 1
    return np.unique(np.concatenate(out))


def _prefix_shingles(sets: DataFrame) -> DataFrame:
    """The shingles of each set's plain prefix, one per row."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                s = np.frombuffer(value.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(s[: _unlike(len(s)) + 1])], names=["shingle"])

    return sets.select("shingles").mapInArrow(emit, "shingle bigint")


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Sorted shingles that stand in many prefixes, at most :data:`FREQUENT_SHINGLES`."""
    total = sets.agg(F.sum(F.octet_length("shingles") / 40 + 1)).first()[0] or 0
    least = max(FREQUENT, int(total / FREQUENT_SHINGLES))
    counted = _prefix_shingles(sets).groupBy("shingle").count().where(F.col("count") > least)
    return np.sort(counted.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def signature_rows(sets: DataFrame) -> DataFrame:
    """``node``, ``key``, ``size``, ``shared`` and each ``signature`` that another node has as well."""
    shared = sets.sparkSession.sparkContext.broadcast(frequent_shingles(sets))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, key, value, common in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                s = np.frombuffer(value.as_py(), np.uint64)
                found = signatures(s, shared.value).view(np.int64)
                columns = [*(np.full(len(found), x, np.int64) for x in (node, key, len(s), common)), found]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "key", "size", "shared", "signature"])

    rows = sets.select("node", "key", "shingles", "shared").mapInArrow(emit, "node bigint, key bigint, size bigint, shared bigint, signature bigint").checkpoint()
    several = rows.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1").select("signature")
    return rows.join(several, "signature").checkpoint()


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [linked(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = sets.select("node", "shingles")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(check, "a bigint, b bigint").checkpoint()


def connected(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``label``) with the groups merged that ``links`` join.

    Links are lifted to the groups' labels.  Every label then takes the
    smallest one among its neighbours, and follows it to where that one
    leads, until nothing changes.
    """
    if links.isEmpty():
        return labels
    lifted = links.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b").where("x <> y").select("x", "y")
    edges = stored(lifted.union(lifted.select("y", "x")).distinct())
    best = stored(edges.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("to")))
    while True:
        step = edges.join(best.toDF("y", "near"), "y").groupBy("x").agg(F.min("near").alias("near"))
        step = best.join(step, "x").select("x", F.least("to", "near").alias("new"), "to")
        step = stored(step.join(best.toDF("new", "jump"), "new").select("x", F.least("new", "jump").alias("new"), "to"))
        done = step.where("new <> to").isEmpty()
        best = step.select("x", F.col("new").alias("to"))
        if done:
            break
    merged = labels.join(best.toDF("label", "to"), "label", "left")
    return stored(merged.select("node", F.coalesce("to", "label").alias("label")))


def _open_signatures(rows: DataFrame, labels: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Signature rows with labels, and a leader for each signature with several labels."""
    labelled = rows.join(labels, "node")
    rank = F.col("key") if order == 0 else F.xxhash64("node", F.lit(order))
    leader = F.min(F.struct(rank.alias("rank"), "node", "size", "shared", "label")).alias("leader")
    leaders = labelled.groupBy("signature").agg(leader, (F.min("label") != F.max("label")).alias("open"))
    return labelled, leaders.where("open").select("signature", "leader")


def _can_link(a: str, b: str) -> Column:
    """Whether both nodes share enough shingles with any others for a link of their sizes.

    A similarity of 0.8 takes 4/9 of both sizes in common.
    """
    sizes = F.col(f"{a}size") + F.col(f"{b}size")
    return F.least(f"{a}shared", f"{b}shared") * 9 >= sizes * 4


def _partners(lists: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of nodes that share a list and must still be held against each other.

    Returns the nodes and the pairs as places among them, sorted by the first.
    ``low`` and ``high`` name the two parts of a long list that meet here.
    Members of a list's largest group need no comparison with each other, so
    only the rest is held against all.
    """
    lists = lists.sort_values(["signature", "low", "high", "label"])
    node, size, shared, label, part = (lists[c].to_numpy(np.int64) for c in ("node", "size", "shared", "label", "part"))
    keys = lists[["signature", "low", "high"]].to_numpy(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])).tolist()
    names, number = np.unique(node, return_inverse=True)
    found, waiting, count = np.zeros(0, np.int64), [], 0
    for start, end in zip(starts, [*starts[1:], len(node)]):
        own = label[start:end]
        first = _firsts(own)
        if len(first) > 1:
            times = np.diff(first, append=len(own))
            largest = int(np.argmax(times))
            rest = start + np.concatenate([np.arange(first[largest]), np.arange(first[largest] + times[largest], len(own))])
            fits = label[rest, None] != own
            fits &= 9 * np.minimum(shared[rest, None], shared[start:end]) >= 4 * (size[rest, None] + size[start:end])
            if keys[start, 1] != keys[start, 2]:
                fits &= part[rest, None] != part[start:end]
            i, j = np.nonzero(fits)
            i, j = number[rest[i]], number[start + j]
            waiting.append(np.unique(np.minimum(i, j) * len(names) + np.maximum(i, j)))
            count += len(waiting[-1])
        if count > 1_000_000 or end == len(node):
            found, waiting, count = np.unique(np.concatenate([found, *waiting])), [], 0
    return names, *np.divmod(found, len(names))


def _linked_with(s: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the ``others`` link with the sorted set ``s``."""
    sizes = np.array([len(o) for o in others])
    values = np.concatenate(others)
    common = s[np.minimum(np.searchsorted(s, values), len(s) - 1)] == values
    common = np.add.reduceat(common, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * common >= 80 * (len(s) + sizes - common)


def _joining_links(lists: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
    """Links ``a``, ``b`` that join the groups of these lists, no more than there are nodes.

    Pairs are verified here.  Those already in one group are skipped, and
    those that don't link leave no row.
    """
    links: list[tuple[int, int]] = []
    if len(lists) and len(sets):
        names, first, second = _partners(lists)
        known = dict(zip(sets["member"].to_numpy(), sets["shingles"]))
        group = np.zeros(len(names), np.int64)
        group[np.searchsorted(names, lists["node"].to_numpy())] = lists["label"].to_numpy()
        starts = _firsts(first)
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(first)]):
            a, others = int(first[start]), second[start:end]
            s = np.frombuffer(known[names[a]], np.uint64)
            for at in range(0, len(others), PAIRS_AT_ONCE):
                some = others[at : at + PAIRS_AT_ONCE]
                some = some[group[some] != group[a]]
                if len(some):
                    for b in some[_linked_with(s, [np.frombuffer(known[names[o]], np.uint64) for o in some])].tolist():
                        if group[a] != group[b]:
                            group[group == group[b]] = group[a]
                            links.append((names[a], names[b]))
    return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])


def _open_links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes with different labels that share a signature, enough to join their groups.

    ``rows`` are signature rows with ``leader``, the first node of the
    signature's list.  The lists of one leader, which mostly hold the same nodes,
    meet in one block together with these nodes' sets.  Long lists are cut into
    parts, and every two parts meet.
    """
    sizes = rows.groupBy("signature").agg(F.ceil(F.count("*") / LISTED_AT_ONCE).cast("int").alias("parts"))
    cut = rows.join(sizes, "signature").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    blocks = max(1, rows.count() // ROWS_LISTED_AT_ONCE)
    lists = met.withColumn("block", F.pmod(F.xxhash64("leader", "low", "high"), F.lit(blocks)))
    lists = lists.select("block", "signature", "low", "high", "part", "node", "size", "shared", "label").checkpoint()
    members = lists.select(F.col("block").alias("place"), F.col("node").alias("member")).distinct()
    needed = members.join(sets.select(F.col("node").alias("member"), "shingles"), "member")
    return lists.groupBy("block").cogroup(needed.groupBy("place")).applyInPandas(_joining_links, "a bigint, b bigint").checkpoint()


def link_nodes(sets: DataFrame, leader_rounds: int = 2) -> DataFrame:
    """``node`` and ``label``, the smallest node that links reach.

    ``sets`` has ``node`` (an integer), ``key`` (small for likely originals,
    which lead first), ``shingles`` (its sorted hashes) and ``shared``, no
    fewer than occur in other sets.
    """
    rows = signature_rows(sets)
    labels = sets.select("node", F.col("node").alias("label"))
    for order in range(leader_rounds):
        labelled, leaders = _open_signatures(rows, labels, order)
        pairs = labelled.join(leaders, "signature").where("label <> leader.label").where(_can_link("", "leader."))
        # One leader for each node and round keeps the sets' traffic in proportion to the nodes.
        pairs = pairs.groupBy(F.col("node").alias("a")).agg(F.min("leader.node").alias("b"))
        labels = connected(labels, verified(pairs, sets))
    labelled, leaders = _open_signatures(rows, labels, 0)
    still_open = labelled.join(leaders.select("signature", F.col("leader.node").alias("leader")), "signature").checkpoint()
    return connected(labels, _open_links(still_open, sets))


def _first_of_component(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``copy``, ``n_shingles`` and ``first`` of each row.

    ``copy`` tells texts with one key apart.  ``first`` holds the smallest key
    that links reach and its copy; null for texts without shingles.
    """
    use_checkpoint_root(df.sparkSession)
    df = df.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    rows = describe_sets(df, ["key", "copy"], "text").checkpoint()
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    firsts = rows.where("number is not null and key is not null").groupBy("number").agg(F.min(F.struct("key", "copy")).alias("first"))
    partners = computed(possible_partners(df.select("text"), total, COUNTED))
    chosen = computed(firsts.join(partners, "number").select("first.key", "first.copy", F.col("number").alias("node")))

    def start():
        return lambda texts: [pa.array([s.tobytes() for s in shingle_sets(texts.to_pylist())], pa.binary())]

    chosen_texts = df.join(chosen, ["key", "copy"])
    sets = map_column(chosen_texts, "text", ["node", "key"], [T.StructField("shingles", T.BinaryType())], start)
    sets = sets.dropDuplicates(["node"]).checkpoint()  # rows may be repeated
    for _ in range(LONER_ROUNDS):  # without the loners found so far, others may show
        total = sets.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0
        partners = computed(possible_partners(sets.select("node", "shingles"), int(total), 256).withColumnRenamed("number", "node"))
        sets = sets.select("node", "key", "shingles").join(partners, "node").withColumns({"size": F.octet_length("shingles") / 8})
        sets = sets.select("node", "key", "shingles", (F.col("size") - F.floor(F.col("size") / 5) + F.col("spare")).cast("long").alias("shared")).checkpoint()
    labels = link_nodes(sets)
    named = labels.withColumnRenamed("node", "number").join(firsts, "number")
    smallest = named.groupBy("label").agg(F.min("first").alias("smallest"))
    linked_firsts = named.join(smallest, "label").select("number", "smallest")
    groups = firsts.join(linked_firsts, "number", "left").select("number", F.coalesce("smallest", "first").alias("first"))
    return rows.join(groups, "number", "left").select("key", "copy", "n_shingles", "first")


def link_components(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``.

    ``key`` is an integer column.  ``component_id`` is the smallest key that
    links reach, the row's own included.  Null and empty texts and those of
    white space have no shingles and link with nothing, not even each other.
    Rows may be repeated, and texts may share a key.
    """
    found = _first_of_component(df, key, text)
    return found.select(F.col("key").alias(key), "n_shingles", F.coalesce("first.key", "key").alias("component_id"))


def keep_one_per_component(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row, that of the smallest key, for each group that links connect.

    Texts without shingles and rows without a key all stay.
    """
    found = _first_of_component(df, key, text).where("first is not null and key is not null")
    is_first = F.struct("key", "copy") == F.col("first")
    counted = found.groupBy("key", "copy").agg(F.first(is_first).alias("stays"), F.count("*").alias("times"))
    marked = computed(counted.where("not stays or times > 1").select(F.col("key").alias("__key"), F.col("copy").alias("__copy"), "stays"))
    same = (F.col(key) == F.col("__key")) & (F.xxhash64(text) == F.col("__copy"))
    kept = df.join(marked, same, "left_anti").select(*df.columns)
    repeated = marked.where("stays").select("__key", "__copy")
    if repeated.isEmpty():
        return kept
    return kept.union(df.join(repeated, same).dropDuplicates(["__key", "__copy"]).select(*df.columns))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents; see :func:`link_components`."""
    return link_components(read_table(spark, folder, "documents"))
