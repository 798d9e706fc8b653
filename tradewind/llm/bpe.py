"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizers file.

A short word is one contiguous row: the parts it is cut into and the merge
rank of each part with its right neighbour.  The lowest rank of the row is
looked up, the boundary in that pair deleted, and the ranks beside it
refreshed, until no pair can merge.  The rows of many words take each step
together.  Words too long for repeated scans keep their ranks in a heap.

Most words of a text have been seen before, so texts are cut at single spaces,
which no token crosses, and only pieces that are new to the worker are merged.
Token ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space of the Unicode standard; Python's own class has four control characters more.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
# A space beside other white space: some token may cross it.
_TOUCHING = [pair for c in map(chr, range(0x3001)) if c.isspace() for pair in (" " + c, c + " ")]
_TOUCHING_ASCII = list(filter(str.isascii, _TOUCHING))
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_NEVER = 1 << 62
LONG_WORD = 128  # bytes; longer words keep their ranks in a heap
ROWS = 4096  # words merged together
PIECES = 250_000  # pieces looked up together
KNOWN = 600_000  # pieces, and words, that a worker remembers


def stretches(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut at and without single spaces."""
    start = 0
    while len(text) - start > size and (cut := _SINGLE_SPACE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable characters stand for themselves, the other bytes in order for
    the letters from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"]
        if (model["type"], before["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None) or \
                before["add_prefix_space"] or not before["use_regex"] or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take white space or whole words are not supported")
        vocab, letters = model["vocab"], byte_letters()
        self.byte_ids = np.zeros(256, np.int64)
        self.byte_ids[list(letters.values())] = [vocab[letter] for letter in letters]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merged = np.array([vocab[left + right] for left, right in merges], np.int64)
        pairs = np.array([vocab[left] << 32 | vocab[right] for left, right in merges], np.int64)
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        longest = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(longest) + ")") if longest else None
        octets = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.added}
        octets |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.octets = pa.array(map(octets.get, range(max(octets) + 1)), pa.binary())  # by id
        self.words = dict(self.added)
        self.pieces: dict[str, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NEVER)

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words of one length; the last column stands for the end of each word."""
        count, size = len(words), len(words[0])
        parts = np.zeros((count, size + 1), np.int64)
        parts[:, :size] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8).reshape(count, size)]
        after = np.tile(np.arange(1, size + 2), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))
        ranks = np.full((count, size + 1), _NEVER)
        ranks[:, :size - 1] = self._ranks_of(parts[:, :size - 1], parts[:, 1:size])
        row = np.arange(count)
        while len(row):
            i = ranks[row].argmin(axis=1)
            lowest = ranks[row, i]
            merging = lowest < _NEVER
            row, i, lowest = row[merging], i[merging], lowest[merging]
            j = after[row, i]
            k = after[row, j]
            parts[row, i] = new = self.merged[lowest]
            parts[row, j] = -1
            after[row, i], before[row, k] = k, i
            ranks[row, j] = _NEVER
            ranks[row, i] = np.where(k < size, self._ranks_of(new, parts[row, k]), _NEVER)
            r, h = row[i > 0], before[row, i][i > 0]
            ranks[r, h] = self._ranks_of(parts[r, h], new[i > 0])
        parts[:, size] = -1
        kept = parts >= 0
        packed, ends = parts[kept].astype("<u4").tobytes(), np.cumsum(4 * kept.sum(axis=1)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts):
                lowest = int(self._ranks_of(np.int64(parts[i]), np.int64(parts[j])))
                if lowest < _NEVER:
                    heapq.heappush(waiting, (lowest, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while waiting:
            lowest, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two has merged since
            parts[i], parts[j] = int(self.merged[lowest]), -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _learn_words(self, words: set[str]) -> None:
        by_size: dict[int, list[bytes]] = {}
        for word in words:
            by_size.setdefault(len(octets := word.encode()), []).append(octets)
        for size, alike in by_size.items():
            for at in range(0, len(alike), ROWS):
                some = alike[at:at + ROWS]
                ids = map(self._merge_long, some) if size > LONG_WORD else self._merge_rows(some)
                self.words.update(zip(map(bytes.decode, some), ids))

    def _words_of(self, piece: str) -> list[str]:
        """A piece has a space before it unless it is written with one, as the first of a stretch is."""
        text = piece[1:] if piece[:1] == " " else " " + piece
        return [text] if text in self.added else WORD.findall(text)

    def _learn(self, pieces: set[str]) -> None:
        """Make sure that the packed ids of ``pieces`` are known."""
        new = list(pieces - self.pieces.keys())
        if len(self.pieces) + len(new) > KNOWN:  # keep those still in use
            self.pieces = {piece: self.pieces[piece] for piece in pieces & self.pieces.keys()}
        words = list(map(self._words_of, new))
        if len(self.words) > KNOWN:
            self.words = self.added | {word: self.words[word] for word in self.words.keys() & set(chain.from_iterable(words))}
        self._learn_words(set(chain.from_iterable(words)) - self.words.keys())
        known = self.words.__getitem__
        self.pieces.update((piece, b"".join(map(known, each))) for piece, each in zip(new, words))

    def _pieces_of(self, text: str) -> Iterator[list[str]]:
        """The text cut where no token crosses: at added tokens and at single spaces between other characters."""
        for part in self.special.split(text) if self.special else (text,):
            for stretch in (part,) if part in self.added else stretches(part):
                touching = _TOUCHING_ASCII if stretch.isascii() else _TOUCHING
                pieces = _SINGLE_SPACE.split(stretch) if any(map(stretch.__contains__, touching)) else stretch.split(" ")
                pieces[0] = " " + pieces[0]
                yield pieces

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Packed ids of each text; strings of added tokens become those tokens, null and '' nothing."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        count = 0

        def look_up() -> None:
            self._learn(set(chain.from_iterable(pieces for _, pieces in waiting)))
            for i, pieces in waiting:
                out[i].append(b"".join(map(self.pieces.__getitem__, pieces)))
            waiting.clear()

        for i, text in enumerate(texts):
            for pieces in self._pieces_of(text or ""):
                waiting.append((i, pieces))
                count += len(pieces)
                if count > PIECES:
                    look_up()
                    count = 0
        look_up()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids, with U+FFFD for bytes that are no UTF-8."""
        if not ids:
            return ""
        _, ends, octets = self.octets.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()  # Arrow keeps the tokens joined
        size = int(np.frombuffer(ends, np.int32)[len(ids) // 4])
        return str(memoryview(octets)[:size], "utf-8", "replace") if size else ""


@lru_cache(maxsize=2)
def codec(definition: str) -> ByteBpe:
    """One codec per vocabulary and Python worker; its known words serve all tasks of the worker."""
    return ByteBpe(definition)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(text: Column, definition: str) -> Column:
    """Packed token ids of a string column (binary; empty for null)."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(codec(definition).encode(texts.to_pylist()), pa.binary())
    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text of packed token ids ('' for null)."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array(map(codec(definition).decode, packed.to_pylist()), pa.string(), size=len(packed))
    return decode(ids)


def encoded_and_decoded(text: Column, definition: str) -> Column:
    """Struct of the packed ``token_ids`` of a string column and the text ``decoded`` from them.

    Spark would encode every text twice for ``encoded(text)`` beside
    ``decoded(encoded(text))``; this encodes it once.
    """
    @F.arrow_udf("token_ids binary, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        bpe = codec(definition)
        ids = bpe.encode(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string(), size=len(ids))],
                                          ["token_ids", "decoded"])
    return encode_and_decode(text)


def encode_documents(docs: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """doc_id, n_tokens and token_ids (packed) of every row of ``docs``, nulls and repeated rows included.

    With ``decode`` also ``decoded``, the text of these ids.
    """
    if decode:
        ids = docs.select("doc_id", encoded_and_decoded(F.col("text"), definition).alias("tokens")).select("doc_id", "tokens.*")
    else:
        ids = docs.select("doc_id", encoded(F.col("text"), definition).alias("token_ids"))
    return ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), *ids.columns[1:])


def token_digests(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; returns digests of the ids and of the decoded text.

    ``vocabulary`` is the path of the tokenizer file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    definition = read_definition(vocabulary or default_vocabulary())
    tokens = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, decode=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
