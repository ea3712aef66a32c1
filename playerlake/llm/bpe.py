"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Most texts repeat the same words, and a byte pair that occurs inside no vocabulary
token can never be merged. Such pairs mark certain cuts: the fragments between them are
encoded on their own, each distinct fragment once, and their ids are put together again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, decoders

from playerlake.llm.memory import release_memory

SPACES = b" \t\n\r\x0b\x0c"
#: White space, if any, and a word of letters that are the same in every normal form.
PLAIN_WORD = re.compile("([ \n]?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)")
#: Distinct words remembered per worker, and the longest one worth remembering.
MEMO_WORDS, LONG_WORD = 800_000, 64
#: Text bytes that are encoded together.
CHUNK_BYTES = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_values() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def certain_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """A 256 x 256 table: whether a text may be cut between two neighbouring bytes.

    A cut is certain if the pair, as the normalizer writes it, is inside no vocabulary
    token and the tokenizer parts the two characters wherever they stand. An apostrophe
    may open a contraction and white space belongs to what follows, so neither is cut
    from its right neighbour. Characters outside ASCII can combine with what precedes
    them; they are parted only from white space after them.
    """
    values = byte_values()
    inside = np.zeros((256, 256), bool)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    for token in tokenizer.get_vocab():
        if token in special:
            continue
        codes = [values[c] for c in token.removesuffix(suffix) if c in values]
        inside[codes[:-1], codes[1:]] = True
    for token in special:
        codes = list(token.encode())
        inside[codes[:-1], codes[1:]] = True
    cuts = np.zeros((256, 256), bool)
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    for left in range(128):
        if left in SPACES or left == ord("'"):
            continue
        for right in range(33, 127):
            pair = normal(chr(left) + chr(right))
            if len(pair) == 2 and not inside[left, right] and not inside[ord(pair[0]), ord(pair[1])]:
                cuts[left, right] = len(tokenizer.pre_tokenizer.pre_tokenize_str(pair)) == 2
    for right in SPACES:
        cuts[:, right] = ~inside[:, right]
        cuts[list(SPACES), right] = False
    return cuts


class FragmentCodec:
    """Encodes and decodes texts exactly as the tokenizer's library does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.numbers = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.cuts = certain_cuts(self.tokenizer).ravel()
        # What no word ends with that a certain cut parts from the next space.
        self.joined = {b"", *(bytes([b]) for b in range(256) if not self.cuts[b << 8 | 32])}
        self.characters = {b: c for c, b in byte_values().items()}
        self.head, self.lower = self._plain_form()
        self.words: dict[bytes, bytes] = {}  # ids of a space and the word
        self.others: dict[bytes, bytes] = {}  # ids of fragments that no space opens
        self.pieces, self.joint = self._pieces()

    def _plain_form(self) -> tuple[str | None, bool]:
        """How a word of plain letters reaches the model: what stands for the space, and if in lower case."""
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        found = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(" Aa"))]
        forms = {head + word: (head, word == "aa") for head in ("", self.characters[32]) for word in ("Aa", "aa")}
        return forms.get(found[0], (None, False)) if len(found) == 1 else (None, False)

    def fragments(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(self.cuts[codes[:-1].astype(np.uint16) << 8 | codes[1:]]) + 1
        ends = ends.tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]

    def _merge(self, fragment: bytes) -> bytes:
        """Ids of one fragment. Plain Latin words go straight to the model, all else through the library."""
        text = fragment.decode()
        plain = PLAIN_WORD.fullmatch(text) if self.head is not None else None
        if plain and (plain[1] != "\n" or not self.head):
            word = plain[2].lower() if self.lower else plain[2]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.characters)
            return b"".join([self.numbers[t.id] for t in self.model.tokenize(self.head + word if plain[1] else word)])
        return b"".join([self.numbers[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _learn(self, words: list[bytes]) -> None:
        """Add words: cut them where it is certain, merge what is new, put the ids together."""
        known, merge = self.words, self._merge
        at = -1
        ids = b""
        for fragment in self.fragments(b" " + b" ".join(words)):
            if fragment[0] == 32:
                if at >= 0:
                    known[words[at]] = ids
                at += 1
                ids = known.get(fragment[1:]) or merge(fragment)
            else:
                ids += self._other(fragment)
        known[words[at]] = ids

    def _other(self, fragment: bytes) -> bytes:
        """Ids of a fragment that no space opens."""
        found = self.others.get(fragment)
        if found is None:
            found = self._merge(fragment)
            if len(fragment) <= LONG_WORD:
                self.others[fragment] = found
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Per UTF-8 text its token ids as little-endian unsigned 32-bit integers."""
        if len(self.words) + len(self.others) > MEMO_WORDS:
            self.words.clear()
            self.others.clear()
        known = self.words
        parts = [t.split(b" ") for t in texts]
        new = set().union(*(ws[1:] for ws in parts)).difference(known)
        # Runs of white space can be tokens: where a space follows white space or ends the text, no word stands alone.
        loose = {w for w in new if w[-1:] in self.joined}
        new = list(new - loose)
        if new:
            self._learn(new)
        known.update(dict.fromkeys(loose))
        result = []
        for text, words in zip(texts, parts):
            try:
                if words[0][-1:] in self.joined:
                    raise TypeError
                first = b"".join(map(self._other, self.fragments(words[0])))
                result.append(first + b"".join([known[w] for w in words[1:]]))
            except TypeError:  # a loose word has no ids
                result.append(b"".join(map(self._other, self.fragments(text))) if text else b"")
        for w in [w for w in new if len(w) > LONG_WORD]:
            del known[w]
        return result

    def _pieces(self) -> tuple[list[bytes] | None, bytes]:
        """The bytes of each id, and what stands between them; none for a decoder with rules of its own."""
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        if self.tokenizer.decoder is None:
            return [n.encode() for n in names], b" "
        if isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            values = byte_values()
            return [bytes(values[c] for c in n) if all(c in values for c in n) else n.encode() for n in names], b""
        return None, b""

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.pieces is None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return self.joint.join([self.pieces[i] for i in numbers]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> FragmentCodec:
    """One codec per worker process and file."""
    return FragmentCodec(path)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``chunk_bytes`` of text, and the texts (null: empty).

    After the last one the memory that the task no longer uses is given back.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        start, size = 0, 0
        lengths = [n or 0 for n in pa.compute.binary_length(texts).to_pylist()]
        for i, n in enumerate(lengths):
            size += n
            if size >= chunk_bytes or i + 1 == len(lengths):
                part = slice(start, i + 1)
                yield batch.slice(start, i + 1 - start), [t or b"" for t in texts[part].to_pylist()]
                start, size = i + 1, 0
        del batch, texts  # before the next batch is read, and before memory is given back
    release_memory()


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 decode: bool = False, end_id: int | None = None, width: int = 4) -> DataFrame:
    """The ``keep`` columns with ``ids`` of each whole text: binary, little-endian, ``width`` bytes an id.

    With ``decode`` the decoded text follows as ``decoded``; with ``end_id`` that id closes
    every document. A null text counts as empty. Rows are independent: repeated ids and
    texts give repeated results, other columns are left out, an empty table stays empty.
    """
    kept = df.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.BinaryType())]
                          + [T.StructField("decoded", T.StringType())] * decode)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for rows, texts in text_chunks(batches, "_text"):
            ids = own.encode(texts)
            decoded = [pa.array([own.decode(i) for i in ids], pa.string())] if decode else []
            ids = [i + end for i in ids]
            if width != 4:
                ids = [np.frombuffer(i, "<u4").astype(f"<u{width}").tobytes() for i in ids]
            columns = [*rows.columns[:-1], pa.array(ids, pa.binary()), *decoded]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*keep, df[text].alias("_text")).mapInArrow(run, schema)
