"""SentencePiece encoding and decoding of whole texts with batched numpy Viterbi.

The distinct words of a batch are grouped by length, and all words of a length
advance together, one character at a time. Hashes of their substrings probe
the sorted hashes of the vocabulary, and vectorised maxima store the
backpointers. Ids equal those of the SentencePiece library, for unigram models
(the highest sum of scores) and for BPE models: there, a path may only take a
piece that merging would have left apart from the piece before it, which
leaves exactly the merged result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: So many words of one length make a batch worth its overhead; fewer advance one by one.
WORTH = 16
#: Documents encoded at a time within a task.
SLICE = 2000


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the prefixes of each row of character codes, by prefix length and row."""
    found = np.zeros((codes.shape[1] + 1, codes.shape[0]), np.uint64)
    for k in range(codes.shape[1]):
        found[k + 1] = found[k] * _BASE + codes[:, k] + np.uint64(1)
    return found


def _codes(words: list[str], length: int) -> np.ndarray:
    flat = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(flat, np.uint32).reshape(len(words), length).astype(np.uint64)


class PieceModel:
    """The vocabulary of a ``.model`` file, ready for batched encoding."""

    def __init__(self, path: str):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            self.content = file.read()
        model = ModelProto()
        model.ParseFromString(self.content)
        kinds = model.SentencePiece
        self.bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        if not self.bpe and model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
            raise ValueError("only unigram and BPE models can be encoded")
        self.texts = [p.piece for p in model.pieces]
        ordinary = [i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.control = {i for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.scores = np.array([p.score for p in model.pieces], np.float64)
        self.rank = {self.texts[i]: -self.scores[i] for i in ordinary}
        self.id_of = {self.texts[i]: i for i in ordinary}
        self.longest = max(len(self.texts[i]) for i in ordinary)
        hashes = np.array([_prefix_hashes(_codes([self.texts[i]], len(self.texts[i])))[-1, 0] for i in ordinary])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(ordinary, np.int64)[order]
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, _BASE)]))
        self.shift = np.uint64(42)
        self.maybe = np.zeros(1 << 22, bool)  # by the leading bits of a hash: may it be a key?
        self.maybe[self.keys >> self.shift] = True
        self.unknown_score = -1.0 if self.bpe else self.scores[ordinary].min() - 10
        #: Pairs of pieces that were compared, and a table by hash in front of them.
        self.apart: dict[int, bool] = {}
        self.slot_pair, self.slot_apart = np.full(1 << 22 if self.bpe else 1, -1), np.zeros(1 << 22 if self.bpe else 1, bool)
        self.byte_of = np.full(128, self.unknown, np.int32)
        for value in range(128):
            self.byte_of[value] = self.byte_ids.get(value, self.unknown)
        self.lone_newline = not any("\n" in t for t in self.texts)

    def merged(self, text: str) -> list[str]:
        """BPE by definition: merge the best adjacent pair, the leftmost of equals, until none forms a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], np.inf))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _apart(self, pair: int) -> bool:
        """Whether merging leaves the two pieces of ``left * pieces + right`` as they are."""
        if pair not in self.apart:
            both = [self.texts[pair // len(self.texts)], self.texts[pair % len(self.texts)]]
            self.apart[pair] = self.merged("".join(both)) == both
        return self.apart[pair]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces ``left`` and ``right`` as neighbours; each pair is worked out once."""
        size = len(self.texts)
        asked = left * size + right
        slots = (asked.astype(np.uint64) * _BASE) >> self.shift
        found = self.slot_apart[slots]
        missed = np.flatnonzero(self.slot_pair[slots] != asked)
        if len(missed):
            pairs, back = np.unique(asked[missed], return_inverse=True)
            results = np.array([self._apart(pair) for pair in pairs.tolist()])
            found[missed] = results[back]
            self.slot_pair[slots[missed]], self.slot_apart[slots[missed]] = asked[missed], found[missed]
        return found

    def _paths(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of one length, all at once.

        Returns, by position and word, the piece that ends there on the best
        path and the length of that piece.
        """
        codes = _codes(words, length)
        prefixes = _prefix_hashes(codes)
        best = np.full((length + 1, len(words)), -np.inf)
        best[0] = 0
        piece = np.full((length + 1, len(words)), self.unknown, np.int64)
        back = np.ones((length + 1, len(words)), np.int32)
        for end in range(1, length + 1):
            best[end] = best[end - 1] + self.unknown_score  # an unknown character, unless a piece does better
            for size in range(min(self.longest, end), 0, -1):  # of equals, the longest last piece
                start = end - size
                asked = prefixes[end] - prefixes[start] * self.powers[size]
                rows = np.flatnonzero(self.maybe[asked >> self.shift])
                at = np.minimum(np.searchsorted(self.keys, asked[rows]), len(self.keys) - 1)
                known = self.keys[at] == asked[rows]
                rows, ids = rows[known], self.ids[at[known]]
                if self.bpe:
                    before = piece[start, rows]
                    free = np.full(len(rows), start == 0) | (before == self.unknown)
                    free[~free] = self.stay_apart(before[~free], ids[~free])
                    rows, ids = rows[free], ids[free]
                    score = np.zeros(len(rows))
                else:
                    score = best[start, rows] + self.scores[ids]
                better = score > best[end, rows]
                rows, ids = rows[better], ids[better]
                best[end, rows], piece[end, rows], back[end, rows] = score[better], ids, size
        spelled = (piece[1:] == self.unknown) & (codes.T < 128)
        piece[1:][spelled] = self.byte_of[codes.T[spelled]]
        return piece, back

    def _path(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for a single word, such as a whole text in a script without spaces."""
        best, piece, back = [0.0], [self.unknown], [1]
        for end in range(1, len(word) + 1):
            most, last, length = best[end - 1] + self.unknown_score, self.unknown, 1
            for size in range(min(self.longest, end), 0, -1):
                found = self.id_of.get(word[end - size:end])
                if found is None:
                    continue
                before = piece[end - size]
                if self.bpe:
                    free = size == end or before == self.unknown or self._apart(before * len(self.texts) + found)
                    score = 0.0 if free else -np.inf
                else:
                    score = best[end - size] + self.scores[found]
                if score > most:
                    most, last, length = score, found, size
            best.append(most)
            piece.append(last)
            back.append(length)
        spelled = [self.byte_of[ord(c)] if i == self.unknown and c < "\x80" else i for i, c in zip(piece[1:], word, strict=True)]
        return np.array([self.unknown, *spelled])[:, None], np.array(back)[:, None]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, with the start and the number of ids of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        parts, total = [], 0
        for length in np.unique(lengths[lengths > 0]).tolist():
            members = np.flatnonzero(lengths == length)
            step = max(1, (1 << 20) // length) if len(members) >= WORTH else 1
            for first in range(0, len(members), step):
                rows = members[first:first + step]
                own = [words[r] for r in rows]
                piece, back = self._path(own[0]) if len(own) == 1 else self._paths(own, length)
                path = np.full((len(rows), length), -1, np.int32)
                at, alive = np.full(len(rows), length), np.arange(len(rows))
                while len(alive):
                    ends = at[alive]
                    path[alive, ends - 1] = piece[ends, alive]
                    at[alive] = ends - back[ends, alive]
                    alive = alive[at[alive] > 0]
                used = path >= 0
                sizes = used.sum(axis=1)
                ids = path[used]
                if self.byte_ids and (ids == self.unknown).any():
                    ids, sizes = self._spelled(own, path)
                starts[rows], counts[rows] = total + np.cumsum(sizes) - sizes, sizes
                parts.append(ids)
                total += len(ids)
        return np.concatenate(parts) if parts else np.zeros(0, np.int32), starts, counts

    def _spelled(self, words: list[str], path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Paths with each unknown character replaced by its bytes (characters of one byte are so already)."""
        ids, sizes = [], []
        for word, row in zip(words, path.tolist(), strict=True):
            before = len(ids)
            for k, i in enumerate(row):
                if i == self.unknown:
                    ids.extend(self.byte_ids[b] for b in word[k].encode("utf-8", "replace"))
                elif i >= 0:
                    ids.append(i)
            sizes.append(len(ids) - before)
        return np.array(ids, np.int32), np.array(sizes, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null for null."""
        import sentencepiece

        if not hasattr(self, "processor"):
            self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        plain = [self.processor.normalize(t) if t else "" for t in texts.to_pylist()]
        mark = next(chr(c) for c in range(0xE000, 0xF900) if not any(chr(c) in t for t in plain))
        marked = pc.replace_substring_regex(pa.array(plain, pa.string()), f"([^{SPACE}]){SPACE}", rf"\1{mark}{SPACE}")
        if self.lone_newline:
            marked = pc.replace_substring(marked, "\n", f"{mark}\n{mark}")
        split = pc.split_pattern(marked, mark)
        words = split.flatten().dictionary_encode()
        ids, first, counts = self.encode_words(words.dictionary.to_pylist())
        chosen = words.indices.to_numpy()
        sizes, starts = counts[chosen], first[chosen]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        offsets = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()), mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for null. Ids outside the vocabulary decode to nothing."""
        parts = [t.replace(SPACE, " ").encode() for t in self.texts] + [b""]
        for value, i in self.byte_ids.items():
            parts[i] = bytes([value])
        for i in self.control:
            parts[i] = b""
        flat = pc.fill_null(ids.flatten(), -1).to_numpy(zero_copy_only=False)
        flat = np.where((flat >= 0) & (flat < len(self.texts)), flat, len(self.texts))
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        pieces = pa.array(parts, pa.binary()).take(pa.array(flat))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
        texts = [t.decode("utf-8", "replace").removeprefix(" ") for t in joined.to_pylist()]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def _mapped(df: DataFrame, columns: list[str], schema: str, work, drop: list[str] = ()) -> DataFrame:
    """``df`` with new columns that ``work`` computes from slices of each Arrow batch."""
    names = [c for c in df.columns if c not in columns and c not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + work(part), names=names + columns)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in names)
    return df.mapInArrow(run, f"{kept}, {schema}")


def encode(df: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """``df`` with ``piece_ids`` (an existing column of that name is replaced)."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    return _mapped(df, ["piece_ids"], "piece_ids array<int>", lambda b: [shared.value.encode(b.column(text_column))])


def decode(df: DataFrame, model: PieceModel, ids_column: str = "piece_ids") -> DataFrame:
    """``df`` with ``decoded``, the text of its ids (an existing column of that name is replaced)."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    return _mapped(df, ["decoded"], "decoded string", lambda b: [shared.value.decode(b.column(ids_column))])


def default_model() -> PieceModel:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its piece ids, their number, and whether decoding them gives the text back.

    A null text has null ids, no pieces, and counts as restored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def both_ways(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = shared.value.encode(batch.column("_text"))
        same = pc.equal(shared.value.decode(ids), batch.column("_text"))
        return [ids, pc.fill_null(pc.list_value_length(ids), 0), pc.fill_null(same, True)]

    return _mapped(docs.select(id_column, F.col(text_column).alias("_text")), ["piece_ids", "n_pieces", "restored"],
                   "piece_ids array<int>, n_pieces int, restored boolean", both_ways, drop=["_text"])


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document with its round trip checked."""
    return encoded_documents(read_table(spark, tables_dir, "documents"), default_model())
