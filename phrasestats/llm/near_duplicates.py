"""Exact similarity join of documents by their word shingles, with PartEnum signatures.

Two sets that are similar enough differ in few elements.  The feature domain
is partitioned into more parts than that, so in at least one part the two
sets have the same elements.  Each part's content makes a signature (the
enumerated subsets are single parts: at hundreds of shingles, larger ones
would only be more).  The number of parts follows the size of the set in
bands of powers of two; a set near a band's lower end also has the signatures
of the band below, so similar sets always share a band.

Empty parts have no signature.  Similar sets that agree in no other part have
differing elements in each filled one, so both fill no more parts than they
can have such elements.  Sets that fill so few also sign each element.

1. Signatures are dealt out and counted.  A set that shares fewer signatures
   with any other than a similar pair must is done: it has no links.  Few
   documents are left.
2. Of equal sets one stays.  A Bloom filter picks these documents, so that
   no text is shuffled.  For each set the rarest signatures that a similar
   pair must meet in form groups.
3. In each group the most typical set is compared with all others, exactly.
   What is not connected then is compared block by block.

No step lists all pairs of a group of copies, and none is left out that
could connect two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.llm.batches import BLANKS, byte_set, distinct, row_sums, slices, split_words, text_bytes
from phrasestats.llm.exact_dedup import hash_filter
from phrasestats.llm.phrase_index import LOWER
from phrasestats.llm.pieces import hash_pieces
from phrasestats.session import stage_table

SEPARATORS = byte_set(BLANKS)
PARTS_PER_SHINGLE = 1.2
PART_BYTES = 8 << 20
NOBODY = np.uint32(0xFFFFFFFF)
MESSAGE = "part int, block string, marks binary, owners binary, ids array<bigint>, sizes binary, needs binary, known binary, digests array<binary>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes end to end, and each text's offset."""
    data, offsets = text_bytes(column)
    words = split_words(LOWER[data], offsets, SEPARATORS)
    which, names = distinct(words.data, words.offsets)
    if not len(names):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = _mix(hash_pieces(names))[which]
    count = np.diff(words.first)
    # A text with fewer words is one shingle; missing words are hashed as 0.
    each = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
    row = np.repeat(np.arange(len(each)), each)
    start = words.first[row] + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    hashes = np.append(hashes, np.zeros(size, np.uint64))
    combined = np.zeros(len(start), np.uint64)
    for i in range(size):
        inside = start + i < words.first[row + 1]
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, hashes[start + i], np.uint64(0))
    combined = _mix(combined)
    order = np.lexsort((combined, row))
    combined, row = combined[order], row[order]
    new = np.append(True, (combined[1:] != combined[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return combined[new], np.searchsorted(row[new], np.arange(len(each) + 1))


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """128 bits for each set, the same for equal sets."""
    sums = [row_sums(_mix(shingles ^ np.uint64(key)).view(np.int64), offsets) for key in (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25)]
    return [x.tobytes() for x in np.stack(sums, 1)]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their bytes of like weight side by side: small ones then compress well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def signatures(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets, the number of the group that each belongs to, and per number its set and least agreement.

    A set's groups are its filled parts in each of its bands, and its single
    elements for a band in which it fills few parts.  Similar sets have a group
    in common of which each shares at least its least agreement with the other.
    """
    size = np.diff(offsets)
    band = np.frexp(np.maximum(size, 1))[1] - 1
    lower = np.flatnonzero((percent * size < 100 * (1 << band)) & (band > 0))
    owner = np.append(np.flatnonzero(size), lower)
    band = np.append(band[size > 0], band[lower] - 1)
    parts = np.ceil(PARTS_PER_SHINGLE * (1 << band)).astype(np.int64)
    length = size[owner]
    ends = np.cumsum(length)
    at = np.repeat(offsets[owner] - (ends - length), length) + np.arange(length.sum())
    number = np.repeat(np.arange(len(owner)), length)
    base = np.cumsum(parts) - parts
    slot = base[number] + (_mix(shingles[at]) % parts[number].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(parts.sum(), np.uint64)
    np.add.at(sums, slot, _mix(shingles[at] ^ np.uint64(0x5851F42D4C957F2D)))
    filled = np.flatnonzero(np.bincount(slot, minlength=len(sums)))
    number = np.searchsorted(base, filled, "right") - 1
    marks = _mix(sums[filled] ^ _mix((filled - base[number]).astype(np.uint64) * np.uint64(64) + band[number].astype(np.uint64)))
    # Each differing element can spoil one part.
    need = np.bincount(number, minlength=len(owner)) - most_differing(length, percent)
    few = np.flatnonzero(need < 1)
    length = length[few]
    ends = np.cumsum(length)
    at = np.repeat(offsets[owner[few]] - (ends - length), length) + np.arange(length.sum())
    single = _mix(shingles[at] ^ np.uint64(0x5851F42D4C957F2D)) ^ _mix(~np.repeat(band[few], length).astype(np.uint64))
    marks = np.append(marks, _mix(single))
    number = np.append(number, np.repeat(len(owner) + np.arange(len(few)), length))
    need = np.append(need, length - most_differing(length, percent))
    return marks, number, np.append(owner, owner[few]), np.maximum(1, need)


def most_differing(size, percent: int):
    """How many elements a set of this size and a similar one can differ in."""
    return size * (100 - percent) // percent


def linkable_documents(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All documents (``id``, ``n_shingles``), whether they may have a link (``linkable``), and their sets' digests."""
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_parts = int(chars) * 2 // PART_BYTES + 1
    n_tasks = int(chars) // (32 << 20) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, "text")):
            shingles, offsets = shingle_sets(batch.column(1), shingle)
            marks, number, owner, need = signatures(shingles, offsets, percent)
            order = np.argsort(marks)
            marks, number = marks[order], number[order].astype(np.uint32)
            begin = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[: len(marks)])
            count = np.diff(np.append(begin, len(marks)))
            # What meets within this block is counted here, and one mark is sent for all.
            met = np.repeat(count > 1, count)
            known = np.bincount(number[met], minlength=len(owner)).astype(np.uint32)
            marks, number = marks[begin], np.where(count > 1, NOBODY, number[begin])
            part = (marks % np.uint64(n_parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, marks, number = part[order], (marks[order] >> np.uint64(32)).astype(np.uint32), number[order]
            cuts = np.flatnonzero(np.append(True, np.diff(part) > 0)[: len(part)])
            name, n = f"{task}-{i}", len(cuts)
            pairs = list(zip(cuts, np.append(cuts[1:], len(part))))
            # Marks ascend within a part, so their differences are small.
            steps = [np.diff(marks[a:b], prepend=np.uint32(0)) for a, b in pairs]
            sizes, needs = np.diff(offsets), np.stack([owner, need], 1) if len(owner) else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(part[cuts], -1), pa.int32()),
                    pa.array([name] * (n + 1)),
                    pa.array([pack_numbers(x) for x in steps] + [None], pa.binary()),
                    pa.array([pack_numbers(number[a:b]) for a, b in pairs] + [None], pa.binary()),
                    pa.array([None] * n + [batch.column(0).to_pylist()], pa.list_(pa.int64())),
                    *(pa.array([None] * n + [x.tobytes()], pa.binary()) for x in (sizes, needs.astype(np.int64), known)),
                    pa.array([None] * n + [set_digests(shingles, offsets)], pa.list_(pa.binary())),
                ],
                MESSAGE_NAMES,
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, owners, blocks, names = [], [], [], []
        for batch in batches:
            heads = batch.filter(pc.equal(batch.column(0), -1))
            if heads.num_rows:
                yield heads
            for name, a, b in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if a is not None:
                    marks.append(np.cumsum(unpack_numbers(a), dtype=np.uint32))
                    owners.append(unpack_numbers(b))
                    blocks.append(np.full(len(marks[-1]), len(names), np.int32))
                    names.append(name)
        if not marks:
            return
        marks, owners, blocks = map(np.concatenate, (marks, owners, blocks))
        order = np.argsort(marks)
        marks = marks[order]
        same = marks[1:] == marks[:-1]
        met = order[np.append(same, False) | np.append(False, same)]
        met = np.sort(met[owners[met] != NOBODY])
        cuts = np.flatnonzero(np.append(True, np.diff(blocks[met]) > 0)[: len(met)])
        for a, b in zip(cuts, np.append(cuts[1:], len(met))):
            row = {"part": 0, "block": names[blocks[met[a]]], "owners": pack_numbers(np.sort(owners[met[a:b]]))}
            yield pa.RecordBatch.from_pylist([row], schema=MESSAGE_ARROW)

    def decide(replies: pa.Table) -> pa.Table:
        head = replies.filter(pc.equal(replies.column("part"), -1)).slice(0, 1).to_pylist()[0]
        own = np.concatenate([unpack_numbers(x or b"") for x in replies.column("owners").to_pylist()])
        needs = np.frombuffer(head["needs"], np.int64).reshape(-1, 2)
        shared = np.frombuffer(head["known"], np.uint32) + np.bincount(own, minlength=len(needs))
        linkable = np.zeros(len(head["ids"]), bool)
        linkable[needs[shared >= needs[:, 1], 0]] = True
        return pa.table({
            "id": pa.array(head["ids"], pa.int64()),
            "n_shingles": np.frombuffer(head["sizes"], np.int64),
            "linkable": linkable,
            "digest": pa.array(head["digests"], pa.binary()),
        })

    spread = F.when(F.col("part") < 0, F.pmod(F.hash("block"), F.lit(n_parts))).otherwise(F.col("part"))
    replies = docs.mapInArrow(send, MESSAGE).repartition(n_parts, spread).mapInArrow(meet, MESSAGE)
    return replies.repartition(n_tasks, "block").groupBy("block").applyInArrow(decide, "id bigint, n_shingles bigint, linkable boolean, digest binary")


MESSAGE_ARROW = pa.schema([
    ("part", pa.int32()),
    ("block", pa.string()),
    ("marks", pa.binary()),
    ("owners", pa.binary()),
    ("ids", pa.list_(pa.int64())),
    ("sizes", pa.binary()),
    ("needs", pa.binary()),
    ("known", pa.binary()),
    ("digests", pa.list_(pa.binary())),
])
MESSAGE_NAMES = MESSAGE_ARROW.names


def _similar(both: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * both >= percent * (a + b - both)


def similar_links(sets: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets among the ``chosen`` (``id``) of ``sets`` (``id``, ``shingles``)."""
    elements = sets.select("id", F.explode("shingles").alias("shingle"))
    # An element that no other set has can't be in common.
    alone = elements.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n = 1")
    alone = alone.groupBy("id").agg(F.count(F.lit(1)).alias("alone"))
    size = F.size("shingles")
    members = stage_table(
        sets.join(chosen.join(alone, "id", "left"), "id")
        .select("id", "shingles", size.alias("size"), (size - F.coalesce("alone", F.lit(0))).alias("common"))
        .where(100 * F.col("common") >= percent * F.col("size")),
        "similar-sets",
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                lists = part.column(1)
                offsets = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
                shingles = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                marks, number, owner, _ = signatures(shingles, offsets.astype(np.int64), percent)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                # A similar set must meet this one in one of so many of its rarest signatures.
                rarest = most_differing(np.diff(offsets)[owner], percent) + 1
                spare = rarest - np.bincount(number, minlength=len(owner))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner[number]]), pa.array(number), pa.array(spare[number], pa.int64()), pa.array(marks.view(np.int64))],
                    ["id", "band", "spare", "mark"],
                )

    marks = stage_table(members.select("id", "shingles").mapInArrow(sign, "id bigint, band bigint, spare bigint, mark bigint"), "set-signatures")
    # Signatures with the same holders form one group, known by the holders' digest.
    held = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("count"), F.bit_xor(F.xxhash64("id")).alias("holders"))
    held = stage_table(held.where("count > 1"), "shared-signatures")
    own = Window.partitionBy("id", "band")
    groups = (
        marks.join(held, "mark")
        .drop("mark")
        .repartition("id")
        .withColumn("rank", F.row_number().over(own.orderBy("count", "holders")))
        .withColumn("shared", F.count(F.lit(1)).over(own))
        # Signatures that no other set has are the rarest and come before these.
        .where(F.col("rank") <= F.col("spare") + F.col("shared"))
        .select("id", F.col("holders").alias("mark"))
        .distinct()
        .join(members.select("id", "size", "common"), "id")
    )
    groups = stage_table(groups, "signature-groups")
    typical = F.struct((-F.col("common") / F.col("size")).alias("rank"), F.col("id").alias("id"), F.col("size").alias("size"), F.col("common").alias("common"))
    hubs = stage_table(groups.groupBy("mark").agg(F.min(typical).alias("hub")), "group-hubs")
    can_be = _similar(F.least("common", "other_common"), F.col("size"), F.col("other_size"), percent)
    first = (
        groups.join(hubs, "mark")
        .select("id", "size", "common", F.col("hub.id").alias("other"), F.col("hub.size").alias("other_size"), F.col("hub.common").alias("other_common"))
        .where((F.col("id") != F.col("other")) & can_be)
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .distinct()
    )
    links = stage_table(_verified(first, members, percent), "hub-links")
    parts = connected_components(links)
    placed = stage_table(
        groups.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed-groups"
    )
    # Groups that are connected throughout need no further comparison.
    ends = placed.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("b"))
    still_open = placed.join(ends.where("low != high"), "mark").select(F.col("id").alias("a"), "b", "component").distinct()
    still_open = stage_table(still_open, "open-groups")
    family = connected_components(still_open.select("a", "b")).withColumnRenamed("component", "family")
    left = still_open.select(F.col("a").alias("id"), "component").distinct().join(family, "id").join(members, "id")
    return links.unionByName(links_between_components(left, percent))


def links_between_components(sets: DataFrame, percent: int, block: int = 500) -> DataFrame:
    """Links between similar sets of one family that are not connected yet.

    ``sets`` has id, family, component, size, common and shingles.  A family's
    sets are dealt into blocks of about ``block`` sets of like size, and each
    pair of blocks whose sizes can be similar is compared in one task, so the
    family's size bounds no task.  Only links are returned, not pairs.
    """
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    sets = stage_table(sets.withColumn("band", band), "unconnected-sets")
    blocks = sets.groupBy("family", "band").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n_blocks"))
    blocks = stage_table(blocks, "family-blocks")
    near = blocks.select("family", F.col("band").alias("other"), F.col("n_blocks").alias("n_other"))
    # Similar sets are in one band or in neighbouring ones.
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    dealt = (
        sets.join(blocks, ["family", "band"])
        .join(near, "family")
        .where(F.abs(F.col("other") - F.col("band")) <= 1)
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_other") - 1)))
    )
    me, you = F.struct(F.col("band").alias("x"), F.col("own").alias("y")), F.struct(F.col("other").alias("x"), F.col("with").alias("y"))
    keyed = dealt.select(
        "family", F.least(me, you).alias("low"), F.greatest(me, you).alias("high"),
        "id", "component", "size", "common", "shingles", (me == F.least(me, you)).alias("first"), (me == you).alias("alone"),
    )

    def compare(rows: pa.Table) -> pa.Table:
        ids, component, size, common = (rows.column(x).to_numpy() for x in ("id", "component", "size", "common"))
        first, alone = rows.column("first").to_numpy(), rows.column("alone")[0].as_py()
        lists = rows.column("shingles").combine_chunks()
        offsets = np.append(0, np.cumsum(size))
        elements = lists.flatten().to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(first), np.flatnonzero(first if alone else ~first)
        found = []
        if len(left) and len(right):
            held = np.concatenate([elements[offsets[i] : offsets[i + 1]] for i in left])
            holder = np.repeat(left, size[left])
            order = np.argsort(held, kind="stable")
            held, holder = held[order], holder[order]
            for j in right:
                most = np.minimum(common[left], common[j])
                if not np.any((100 * most >= percent * (size[left] + size[j] - most)) & (component[left] != component[j])):
                    continue
                own = elements[offsets[j] : offsets[j + 1]]
                low, high = np.searchsorted(held, own), np.searchsorted(held, own, "right")
                n = high - low
                both = np.bincount(holder[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())], minlength=len(ids))
                similar = (100 * both >= percent * (size + size[j] - both)) & (component != component[j]) & first
                found += [(ids[i], ids[j]) for i in np.flatnonzero(similar)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return keyed.groupBy("family", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    side = lambda name: members.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(_similar(both, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of everything in ``links`` (a, b).

    Alternates two steps until nothing changes: each node links its larger
    neighbours, and then itself and its smaller ones, to the smallest.
    """
    edges = stage_table(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    before = edges.agg(*digest).first()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stage_table(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stage_table(large, "large-star")
        least = stage_table(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        edges = stage_table(small.where("u != v").distinct(), "small-star")
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by similar texts.

    A text's set holds its distinct runs of ``shingle`` words (a shorter text
    is one run), with A-Z in lower case; two documents are linked if their
    sets' intersection is ``percent`` of their union or more.  Returns for
    every document its id, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links.  Null texts and texts without words are linked with
    nothing.  A repeated row is returned as often as it is there; an id that
    repeats with different texts is an error.  A row without an id belongs to
    the group of the documents with the same set, if any, and links no others.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sizes = stage_table(linkable_documents(source, shingle, percent), "linkable")

    equal = stage_table(sizes.where("linkable").groupBy("digest").agg(F.min("id").alias("first")), "equal-sets")
    chosen = equal.select(F.col("first").alias("id")).where("id IS NOT NULL")
    may_be_chosen = hash_filter(chosen.select(F.xxhash64("id").alias("key")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (x.filter(pa.array(may_be_chosen(x.column(2).to_numpy()))) for x in batches)
        for batch in slices(wanted, "text", 2 << 20):
            shingles, offsets = shingle_sets(batch.column(1), shingle)
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "shingles"])

    keyed = source.select("id", "text", F.xxhash64("id").alias("key"))
    sets = stage_table(keyed.mapInArrow(collect, "id bigint, shingles array<bigint>"), "shingle-sets")
    sets = _one_row_per_id(sets)
    parts = connected_components(similar_links(sets, chosen, percent))
    groups = equal.join(parts.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    return sizes.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _one_row_per_id(sets: DataFrame) -> DataFrame:
    """``sets`` without repeated rows; they are rare, so sets are shuffled only if an id occurs twice."""
    repeated = sets.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND id IS NOT NULL")
    if repeated.isEmpty():
        return sets
    same = F.min("shingles") == F.max("shingles")
    one = sets.groupBy("id").agg(F.min("shingles").alias("shingles"), same.alias("same"))
    checked = F.when(F.col("same") | F.col("id").isNull(), F.col("shingles"))
    failed = F.raise_error(F.concat(F.lit("different texts have the id "), F.col("id").cast("string"))).cast("array<bigint>")
    return stage_table(one.select("id", F.coalesce(checked, failed).alias("shingles")), "single-sets")
