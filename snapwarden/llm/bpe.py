"""Encoding texts as BPE token ids and decoding them again, for tokenizers given as files.

Method: forced-boundary splitting. A pair of neighbouring symbols that no vocabulary token
holds inside it can never be merged, so every such pair marks a certain cut. Texts fall into
fragments at these cuts, each fragment is encoded on its own, and the results are joined.
White space is such a cut for the tokenizers meant here, which drop it; a text is therefore
looked up chunk by chunk, and each chunk seen for the first time is normalised, split into
words and cut into fragments. Chunks and fragments repeat, so each is encoded about once a
worker.

Supported files: the JSON format of the ``tokenizers`` library with a BPE model, byte-level
symbols and a normaliser that turns white space into single spaces.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snapwarden.llm.parts import with_columns_replaced
from snapwarden.llm.words import EXACT, hash_words, text_bytes, word_spans
from snapwarden.session import ship_package

#: A worker forgets its chunks when it knows so many, which bounds its memory.
KNOWN_CHUNKS = 1_500_000
_WHITE = regex.compile(r"\s+")
_BATCH_CHARS = 4_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: the
    byte's own where Latin-1 prints one, else the next unused from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


class ChunkTable:
    """Token ids of chunks between white space, kept so that whole texts are looked up."""

    def __init__(self, encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = KNOWN_CHUNKS):
        self.encode_chunks, self.limit = encode_chunks, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.lengths = array("i"), array("q"), array("i")

    def _learn(self, chunks: list[str]) -> None:
        ids, lengths = self.encode_chunks(chunks)
        self.starts.frombytes((len(self.ids) + np.cumsum(lengths) - lengths).astype("i8").tobytes())
        self.lengths.frombytes(lengths.astype("i4").tobytes())
        self.ids.frombytes(ids.astype("i4").tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (then the total)."""
        data, at = text_bytes(texts)
        begins, ends, firsts = word_spans(data, at)
        if not len(begins):
            return np.zeros(0, np.int32), firsts
        hashes, which = np.unique(hash_words(data, at, EXACT)[0], return_inverse=True)
        if len(self.codes) + len(hashes) > self.limit:
            self._clear()
        spot = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[spot] == hashes
        known &= spot < len(self.hashes)
        new = np.flatnonzero(~known)
        if len(new):
            place = np.empty(len(hashes), np.int64)
            place[which] = np.arange(len(which))
            whole, place = data.tobytes(), place[new]
            codes = len(self.codes) + np.arange(len(new))
            self._learn([whole[a:b].decode() for a, b in
                         zip(begins[place].tolist(), ends[place].tolist(), strict=True)])
            self.codes = np.insert(self.codes, spot[new], codes)
            self.hashes = np.insert(self.hashes, spot[new], hashes[new])
            spot = np.searchsorted(self.hashes, hashes)
        codes = self.codes[spot][which]
        lengths = np.frombuffer(self.lengths, np.int32)[codes]
        stops = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        spots = np.repeat(np.frombuffer(self.starts, np.int64)[codes] - stops[:-1], lengths)
        spots += np.arange(stops[-1])
        return np.frombuffer(self.ids, np.int32)[spots] if len(spots) else np.zeros(
            0, np.int32), stops[firsts]


class FragmentEncoder:
    """BPE over the fragments between certain cuts, all fragments of a call at once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        codes = {s: b for b, s in symbols.items()}
        # A byte at the end of a word is a symbol of its own where the vocabulary marks ends.
        self.at_end = 256 if suffix else 0
        self.first_ids = np.array([vocab[symbols[b]] for b in range(256)] +
                                  [vocab[symbols[b] + suffix] for b in range(256)])
        self.inside = np.zeros((512, 512), bool)
        for token in vocab:
            row = [codes[c] for c in token.removesuffix(suffix)]
            if row and suffix and token.endswith(suffix):
                row[-1] += self.at_end
            self.inside[row[:-1], row[1:]] = True
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[x] * self.size + vocab[y] for x, y in pairs])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.joined = np.array([vocab[x + y] for x, y in pairs])[self.ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = "|".join(map(regex.escape, self.special)) or "(?!)"
        self.at_special = regex.compile(f"({strings})")
        self.unusual = regex.compile(rf"\s|{strings}")
        self.normalizer = Tokenizer.from_file(tokenizer_file).normalizer
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        words = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.words = regex.compile(f"{words}| ")

    def _merge(self, ids: np.ndarray, fragment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each round joins, in every fragment, its pair of lowest rank wherever it stands.

        Takes and returns symbols and the number of the fragment each belongs to.
        """
        ended: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        while len(ids):
            key = np.append(ids[:-1] * self.size + ids[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            found = self.keys[at] == key
            found[:-1] &= fragment[1:] == fragment[:-1]
            rank = np.where(found, self.ranks[at], none)
            heads = np.flatnonzero(np.diff(fragment, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(heads, append=len(ids)))
            over = best == none
            ended.append((ids[over], fragment[over]))
            pairs = np.flatnonzero((rank == best) & ~over)
            # Pairs of three equal symbols overlap: every other one of such a run is joined.
            run = np.maximum.accumulate(np.where(np.diff(pairs, prepend=-2) != 1, pairs, 0))
            pairs = pairs[(pairs - run) % 2 == 0]
            ids[pairs] = self.joined[at[pairs]]
            left = ~over
            left[pairs + 1] = False
            ids, fragment = ids[left], fragment[left]
        ids = np.concatenate([e[0] for e in ended] or [ids])
        fragment = np.concatenate([e[1] for e in ended] or [fragment])
        order = np.argsort(fragment, kind="stable")
        return ids[order], fragment[order]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces without white space, in a row, and the piece of each id."""
        text = " ".join(pieces)
        words = self.words.findall(self.normalizer.normalize_str(text) if self.normalizer
                                   else text)
        # In these bytes a line feed ends a word and a space is the gap between two pieces.
        data = np.frombuffer("\n".join(words).encode(), np.uint8)
        solid = (data != 10) & (data != 32)
        symbols = data[solid].astype(np.int64)
        word, piece = np.cumsum(data == 10)[solid], np.cumsum(data == 32)[solid]
        new_word = np.diff(word, prepend=-1, append=-1) != 0
        symbols[new_word[1:]] += self.at_end
        cut = new_word[:-1]
        cut[1:] |= ~self.inside[symbols[:-1], symbols[1:]]
        ids, fragment = self._merge(self.first_ids[symbols], np.cumsum(cut) - 1)
        return ids, piece[cut][fragment]

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in a row, and the number of ids of each chunk."""
        pieces, owners, special = [], [], {}
        for k, chunk in enumerate(chunks):
            if chunk and not self.unusual.search(chunk):
                pieces.append(chunk)
                owners.append(k)
                continue
            for part in self.at_special.split(chunk):
                if part in self.special:
                    special[len(pieces)] = self.special[part]
                    found = ["a"]  # holds the place of one id
                else:
                    found = [x for x in _WHITE.split(part) if x]
                pieces += found
                owners += [k] * len(found)
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(len(chunks), np.int64)
        ids, piece = self._encode_pieces(pieces)
        for at, special_id in special.items():
            ids[np.searchsorted(piece, at)] = special_id
        return ids, np.bincount(np.array(owners)[piece], minlength=len(chunks))


@functools.lru_cache(maxsize=2)
def _fragment_table(tokenizer_file: str) -> ChunkTable:
    return ChunkTable(FragmentEncoder(tokenizer_file).encode_chunks)


@functools.lru_cache(maxsize=2)
def library_table(tokenizer_file: str) -> ChunkTable:
    """Chunks encoded by the ``tokenizers`` library itself; the file names a special token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    mark_id, mark = next((i, t.content) for i, t in
                         tokenizer.get_added_tokens_decoder().items() if t.special)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many chunks go in one text, with a special token after each to tell their ids apart;
        a chunk that holds this token itself is encoded alone."""
        alone = {k: tokenizer.encode(c, add_special_tokens=False).ids
                 for k, c in enumerate(chunks) if mark in c}
        joined = [mark.join(["" if k in alone else c for k, c in
                             enumerate(chunks[low:low + 1000], low)] + [""])
                  for low in range(0, len(chunks), 1000)]
        rows = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in rows), np.int64)
        ends = np.flatnonzero(ids == mark_id)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != mark_id]
        if alone:
            pieces = np.split(ids, np.cumsum(lengths)[:-1])
            for k, own in alone.items():
                pieces[k], lengths[k] = np.array(own, np.int64), len(own)
            ids = np.concatenate(pieces)
        return ids, lengths

    return ChunkTable(encode)


def encode_column(table: ChunkTable, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
    """Ids of a text column in runs of bounded size: each run's first row, and its lists."""
    lengths = np.asarray(pc.fill_null(pc.utf8_length(texts), 0), np.int64)
    group = np.cumsum(lengths) // _BATCH_CHARS
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for low, high in zip(edges, edges[1:], strict=False):
        ids, at = table.encode(texts.slice(low, high - low))
        yield low, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))


def encode_texts(docs: DataFrame, tokenizer_file: str, text_column: str = "text",
                 ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the text replaced by its token ids (array of int, never null).

    Whole texts are encoded, without special tokens added; the strings of special tokens
    inside a text become their ids. A null or empty text has no ids. A column already named
    ``ids_column`` is replaced.
    """
    ship_package(docs.sparkSession)
    schema = with_columns_replaced(docs.schema, [text_column],
                                   [T.StructField(ids_column, T.ArrayType(T.IntegerType()))])
    kept = schema.names[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _fragment_table(tokenizer_file)
        for batch in batches:
            others = batch.select(kept)
            for low, ids in encode_column(table, batch.column(text_column)):
                run = others.slice(low, len(ids))
                yield pa.RecordBatch.from_arrays([*run.columns, ids], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_ids(frame: DataFrame, tokenizer_file: str, ids_column: str = "token_ids",
               text_column: str = "decoded") -> DataFrame:
    """``frame`` with the ids replaced by the text they stand for, special tokens included.

    Written for tokenizers without a decoder of their own, whose decoded text is the tokens
    joined by one space. No ids give an empty text, null ids a null text; an id outside the
    vocabulary is an error.
    """
    ship_package(frame.sparkSession)
    schema = with_columns_replaced(frame.schema, [ids_column],
                                   [T.StructField(text_column, T.StringType())])
    kept = schema.names[:-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer_file)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                run = batch.slice(low, 500)
                ids = run.column(ids_column)
                at = pa.array(np.asarray(ids.offsets) - ids.offsets[0].as_py(), pa.int32())
                words = pa.ListArray.from_arrays(at, tokens.take(ids.flatten()))
                text = pc.if_else(ids.is_valid(), pc.binary_join(words, " "), None)
                yield pa.RecordBatch.from_arrays([*run.select(kept).columns, text],
                                                 names=schema.names)

    return frame.mapInArrow(decode, schema)


@functools.lru_cache(maxsize=2)
def _tokens(tokenizer_file: str) -> pa.Array:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    if spec.get("decoder") is not None:
        raise ValueError("only tokenizers without a decoder are supported")
    by_id = {i: t for t, i in spec["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())
