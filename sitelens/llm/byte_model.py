"""Language-model scores by prediction by partial matching over bytes.

The model is a tree of byte contexts.  A byte that its longest known context
has not seen is coded after an escape to the next shorter context, where the
bytes that the longer one had seen are excluded.  The tree holds every context
of the training texts, however rare, so it grows with them and is split among
tasks by the last bytes of the context.

Texts are dealt into groups of a few megabytes.  A group sends each part of the
tree its different contexts once, with their counts in the training texts; the
part adds up the counts of all groups and returns the log chances, with which
the group's texts are scored.  Words are counted in the same way.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.words import small_batches, text_bytes, word_hashes

#: Bytes of context.
ORDER = 6
#: Bytes of text for each part of the tree, and for each group of texts.
BYTE_SHARE = 1 << 24
GROUP_SHARE = 1 << 24
#: Bytes of context that choose the part of the tree; all longer contexts that end in them are in the same part.
PART_ORDER = 3

DISCOUNT = 0.5

_EDGE = 0xFF  # before the first and after the last byte of a text; no UTF-8 text holds it
_END_WORD = -1
_WORD = np.uint64(1 << 62)  # marks the key of a word; those of bytes with their context are smaller
_HELD = 1_500_000
#: Keys in a list.
_LISTED = 1 << 12
#: Keys of a part whose tree is built at once.
_BUILT = 1 << 18
#: Bytes of text that a task reads at once.
_READ = 1 << 20


def _gram_blocks(texts: pa.Array, step: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of every text, and its end, with the bytes before it as one number; and the number of its text.

    Blocks are bounded, however long a text is.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    ends = offsets[1:] + ORDER * np.arange(1, len(sizes) + 1)
    padded = np.full(len(data) + ORDER * len(sizes) + 2, _EDGE, np.uint8)
    for first, last, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), ends.tolist(), strict=True):
        padded[end - last + first : end] = data[first:last]
    for first in range(ORDER, len(padded) - 1, step):
        last = min(first + step, len(padded) - 1)
        # Eight bytes from each place, as one number, of which the last is not needed.
        grams = np.ndarray(last - first, ">u8", padded, first - ORDER, (1,)).astype(np.uint64) >> np.uint64(8)
        here = slice(*np.searchsorted(ends, [first, last - 1]) + [0, 1])
        text = np.repeat(np.arange(len(ends))[here], np.diff(np.minimum(ends[here] + 1, last), prepend=first))
        coded = np.arange(first, last) >= (ends - sizes)[text]
        yield grams[coded], text[coded]


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts) if len(keys) else counts


def count_texts(texts: DataFrame) -> DataFrame:
    """Rows (word, key, n): how often each byte with a short context, and each word, occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {False: [], True: []}

        def flush() -> Iterator[pa.RecordBatch]:
            for word, parts in held.items():
                if parts:
                    keys, counts = _summed(*map(np.concatenate, zip(*parts, strict=True)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), word)), pa.array(keys.astype(np.uint64).view(np.int64)), pa.array(counts)], ["word", "key", "n"])
                    parts.clear()

        for batch in small_batches(batches, "text", 4 << 20):
            held[False] += [_summed((grams & np.uint64(_low(PART_ORDER - 1))).astype(np.uint32)) for grams, _ in _gram_blocks(batch["text"])]
            held[True].append(_summed(_tokens(batch["text"])[0]))
            if sum(len(keys) for parts in held.values() for keys, _ in parts) > _HELD:
                yield from flush()
        yield from flush()

    return texts.mapInArrow(run, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word and of the end of every text, and the number of its text."""
    hashes, offsets = word_hashes(texts)
    hashes = np.insert(hashes, offsets[1:], np.array([_END_WORD]).view(np.uint64))
    return hashes >> np.uint64(2) | _WORD, np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)


def _low(order: int) -> int:
    """Mask of a byte and ``order`` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of the tree that holds a byte with its context."""
    return (keys.view(np.int64) & (_low(PART_ORDER) - 0xFF)) * 40503 % 1_000_003 % parts


def _packed(keys: np.ndarray, values: np.ndarray) -> bytes:
    # Bytes of equal weight lie together, as those of sorted numbers are alike.
    return pa.compress(b"".join(a.view(np.uint8).reshape(len(a), 8).T.tobytes() for a in (keys, values)), "zstd", asbytes=True)


def _unpacked(lists: pa.RecordBatch, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys and values of each list."""
    for n, packed in zip(lists["n"].to_pylist(), lists["packed"], strict=True):
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), 16 * n, "zstd"), np.uint8).reshape(2, 8, n)
        keys, values = (np.ascontiguousarray(a.T).view(np.uint64)[:, 0] for a in planes)
        yield keys, values.view(kind)


def _questions(rows: DataFrame, parts: int) -> DataFrame:
    """Rows (part, home, n, packed): lists of the different keys of each group of texts, with their counts in its training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, n = [], np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def merged() -> tuple[np.ndarray, np.ndarray]:
            marked = np.concatenate(held)
            held.clear()
            marked.sort()
            own = marked >> np.uint64(1)
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            own, trained = own[starts], np.add.reduceat(marked & np.uint64(1), starts).view(np.int64)
            return _summed(np.concatenate([keys, own]), np.concatenate([n, trained])) if len(keys) else (own, trained)

        for batch in small_batches(batches, "text", _READ):
            home, training = batch["home"][0].as_py(), batch["training"].to_numpy(zero_copy_only=False).astype(np.uint64)
            for grams, text in (*_gram_blocks(batch["text"]), _tokens(batch["text"])):
                held.append(grams << np.uint64(1) | training[text])
                if sum(map(len, held)) > max(4 * _HELD, len(keys)):
                    keys, n = merged()
        if held:
            keys, n = merged()
        part = _part(keys, parts).astype(np.min_scalar_type(parts))
        order = np.argsort(part, kind="stable")
        keys, n, part = keys[order], n[order], part[order]
        edges = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]]).tolist()
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            spans = [(first, min(first + _LISTED, stop)) for first in range(start, stop, _LISTED)]
            lists = [_packed(keys[first:last], n[first:last]) for first, last in spans]
            same = [pa.array(np.full(len(spans), k, np.int32)) for k in (part[start], home)]
            yield pa.RecordBatch.from_arrays([*same, pa.array([last - first for first, last in spans], pa.int32()), pa.array(lists, pa.binary())], ["part", "home", "n", "packed"])

    return rows.groupBy("home").applyInArrow(run, "part int, home int, n int, packed binary")


def _answers(questions: DataFrame, short: tuple[np.ndarray, np.ndarray], parts: int) -> DataFrame:
    """Rows (home, n, packed): the same lists with the log chance of each byte, or the count of each word, in all training texts."""

    def chances(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log chances by the whole tree, of which a slice is built at a time for the bytes that are new in their full context."""
        context, slices = keys >> np.uint64(8), 1 + len(keys) // _BUILT
        starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        whole = np.repeat(np.add.reduceat(n, starts), np.diff(np.append(starts, len(keys))))
        seen, logs = n > 0, np.zeros(len(keys))
        logs[seen] = (np.log10(n[seen] - DISCOUNT) - np.log10(whole[seen])).astype(np.float32)
        own = _part(keys, parts * slices) // parts
        for k in range(slices):
            known, new = (np.flatnonzero((own == k) & of) for of in (seen, ~seen))
            if not len(new):
                continue
            levels = [_summed(short[0] & np.uint64(_low(k)), short[1]) if k < PART_ORDER else _summed(keys[known] & np.uint64(_low(k)), n[known]) for k in range(ORDER + 1)]
            logs[new] = _coder(link_levels(levels))(keys[new])
        return logs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The lists are needed again once all counts are known; they can be many for a common context.
        with tempfile.TemporaryFile() as file:
            keys, n, held, writer = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], None
            for batch in batches:
                writer = writer or pa.ipc.new_stream(file, batch.schema)
                writer.write_batch(batch)
                for pair in _unpacked(batch, np.int64):
                    held.append(pair)
                    if len(held) * _LISTED > max(_HELD, len(keys)):
                        keys, n = _summed(*map(np.concatenate, zip((keys, n), *held, strict=True)))
                        held.clear()
            if writer is None:
                return
            writer.close()
            keys, n = _summed(*map(np.concatenate, zip((keys, n), *held, strict=True)))
            held.clear()
            words = int(np.searchsorted(keys, _WORD))
            values = np.concatenate([chances(keys[:words], n[:words]) if words else [], n[words:].astype(np.float64)])
            find = _finder(keys)
            file.seek(0)
            for batch in pa.ipc.open_stream(file):
                lists = [_packed(wanted, values[find(wanted)]) for wanted, _ in _unpacked(batch, np.int64)]
                yield pa.RecordBatch.from_arrays([batch["home"], batch["n"], pa.array(lists, pa.binary())], ["home", "n", "packed"])

    return questions.repartitionById(parts, "part").select("home", "n", "packed").mapInArrow(run, "home int, n int, packed binary")


def link_levels(levels: list[tuple[np.ndarray, np.ndarray]]) -> list[dict[str, np.ndarray]]:
    """The tree from the sorted grams of each order and their counts.

    Every count is lowered by ``DISCOUNT``; what that leaves of a context is the
    chance of an escape.

    ``gram``/``count``/``whole``: a context with a byte, its log count, and the log total
    of the context.  ``context``: with ``escape`` when it is the longest known,
    and ``total``/``further`` (log total and log escape) of the next shorter
    context once its own bytes are excluded there.
    """
    tree, shorter = [], None
    for order, (keys, n) in enumerate(levels):
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] >> np.uint64(8) != keys[:-1] >> np.uint64(8)])) if len(keys) else np.zeros(0, np.int64)
        contexts, kinds = keys[starts] >> np.uint64(8), np.diff(np.append(starts, len(keys)))
        whole = (np.add.reduceat(n, starts) if len(keys) else n).astype(np.float64)
        level = {"gram": keys, "count": np.log10(n - DISCOUNT), "whole": np.repeat(np.log10(whole), kinds), "context": contexts, "escape": np.log10(DISCOUNT * kinds) - np.log10(whole)}
        level["total"] = level["further"] = np.zeros(len(contexts))
        if order and len(keys):
            above_contexts, above_whole, above_kinds = shorter
            above_keys, above_n = levels[order - 1]
            seen = np.add.reduceat(above_n[np.searchsorted(above_keys, keys & np.uint64((1 << 8 * order) - 1))], starts)
            at = np.searchsorted(above_contexts, contexts & np.uint64((1 << 8 * (order - 1)) - 1))
            left, escaping = above_whole[at] - seen, DISCOUNT * (above_kinds[at] - kinds)
            level["total"] = np.log10(np.maximum(left, DISCOUNT))
            level["further"] = np.where(escaping > 0, np.log10(np.maximum(escaping, DISCOUNT)) - level["total"], 0)
        tree.append({name: a if a.dtype == np.uint64 else a.astype(np.float32) for name, a in level.items()})
        shorter = contexts, whole, kinds
    return tree


def _finder(keys: np.ndarray):
    """Look up many numbers among sorted ones: first in a table by hash, the rest by bisection; -1 if missing."""
    shift = np.uint64(64 - max(10, len(keys).bit_length() + 2))
    odd = np.uint64(0x9E3779B97F4A7C15)
    slots = np.zeros(1 << 64 - int(shift), np.int32)
    slots[(keys * odd >> shift).astype(np.int64)] = np.arange(len(keys))

    def find(wanted: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), -1)
        at = slots[(wanted * odd >> shift).astype(np.int64)]
        rest = np.flatnonzero(keys[at] != wanted)
        other = np.minimum(np.searchsorted(keys, wanted[rest]), len(keys) - 1)
        at[rest] = np.where(keys[other] == wanted[rest], other, -1)
        return at

    return find


def _coder(tree: list[dict[str, np.ndarray]]):
    """Function from bytes with their contexts to the log10 probability of each."""
    grams, contexts = [_finder(level["gram"]) for level in tree], [_finder(level["context"]) for level in tree]
    unseen = -np.log10(max(1, 256 - len(tree[0]["gram"])))

    def coded(keys: np.ndarray) -> np.ndarray:
        result, active = np.zeros(len(keys)), np.arange(len(keys))
        longest = np.ones(len(keys), bool)  # no context is known yet, so nothing is excluded
        total, further = np.zeros(len(keys), np.float32), np.zeros(len(keys), np.float32)
        for order in range(ORDER, -1, -1):
            level, wanted = tree[order], keys & np.uint64((1 << 8 * (order + 1)) - 1)
            at = grams[order](wanted)
            hit = at >= 0
            found = at[hit]
            result[active[hit]] += level["count"][found] - np.where(longest[hit], level["whole"][found], total[hit])
            active, keys, longest, total, further, wanted = (a[~hit] for a in (active, keys, longest, total, further, wanted))
            at = contexts[order](wanted >> np.uint64(8))
            known = np.flatnonzero(at >= 0)
            found = at[known]
            result[active[known]] += np.where(longest[known], level["escape"][found], further[known])
            longest[known], total[known], further[known] = False, level["total"][found], level["further"][found]
        result[active] += unseen
        return result

    return coded


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the rows for which ``training`` holds.

    One row (id, in_training, n_tokens, n_known, train_tokens, base_score,
    score) per input row; repeated rows repeat their result.  ``score`` is the
    log10 probability of the text's bytes and its end.  ``base_score`` is that
    of a model of single words with add-one smoothing, whose tokens are the
    text's words and its end.  A null text is empty.  Without training rows all
    bytes are equally likely.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = count_texts(rows.where("training").select("text")).persist(StorageLevel.DISK_ONLY)
    tokens, kinds = counts.where("word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    short = counts.where(~F.col("word")).select("key", "n").toArrow()
    short = short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()
    counts.unpersist()
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    parts, homes = 1 + size // BYTE_SHARE, 1 + size // GROUP_SHARE

    # The group depends on the row alone, so it is the same whenever the texts are read.
    rows = rows.withColumn("home", F.pmod(F.xxhash64("id", "text"), F.lit(homes)).cast("int")).repartition(homes, "home")
    answers = _answers(_questions(rows, parts), short, parts).repartition(homes, "home")
    per_token = np.log10(tokens + kinds + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, find = [], None

        def answered(wanted: np.ndarray) -> np.ndarray:
            at = find(wanted)
            if (at < 0).any():
                raise ValueError("the texts changed while they were scored")
            return values[at]

        for batch in batches:
            held += _unpacked(batch.filter(batch["packed"].is_valid()), np.float64)
            for texts in small_batches([batch.filter(batch["packed"].is_null())], "text", _READ):
                if find is None:  # all answers come before the texts
                    keys, values = map(np.concatenate, zip(*held, strict=True))
                    held.clear()
                    order = np.argsort(keys)
                    keys, values = keys[order], values[order]
                    find = _finder(keys)
                score = np.zeros(len(texts))
                for grams, text in _gram_blocks(texts["text"]):
                    score += np.bincount(text, answered(grams), len(texts))
                words, text = _tokens(texts["text"])
                n, sizes = answered(words), np.bincount(text, minlength=len(texts))
                base = np.bincount(text, np.log10(n + 1), len(texts)) - sizes * per_token
                columns = [sizes, np.bincount(text[n > 0], minlength=len(texts)), np.full(len(texts), tokens), base, score]
                yield pa.RecordBatch.from_arrays([texts["id"], texts["training"], *map(pa.array, columns)], names)

    names = [id_col, "in_training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    together = rows.unionByName(answers, allowMissingColumns=True).sortWithinPartitions("home", F.col("packed").isNull())
    return together.groupBy("home").applyInArrow(run, f"`{id_col}` {dict(rows.dtypes)['id']}, in_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model of six in seven of them, chosen by the checksum of their id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
