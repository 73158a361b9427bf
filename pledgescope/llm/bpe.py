"""Byte-pair encoding and decoding in batched numpy merge rounds."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgescope.llm.words import coded_words, split_words

FIRST_SPECIAL = 0x200
# Chunks of printable ASCII and accented Latin-1 letters, which the rules of the
# vocabulary only lower-case and split at these borders; a line feed parts the chunks.
LATIN_CHUNK = "^[!-~À-ÖØ-öø-ÿ]*$"
LATIN_PIECES = re.compile("\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00a1-\u01ff]+|[0-9]|[^\na-z0-9\u00a1-\u01ff]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest for U+0100 onwards.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def take_ragged(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged array (``starts`` has one more entry than rows), and their new starts."""
    lengths = np.diff(starts)[rows]
    new = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(new[-1]) + np.repeat(starts[:-1][rows] - new[:-1], lengths)], new


class WordBpe:
    """A byte-level BPE vocabulary with word ends, which drops white space.

    Read from a tokenizer file in JSON. Its normalizer and its split into pieces are
    applied to whatever stands between ASCII white space; the merges are our own.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocab = model["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # A special token is a piece of one letter, beyond those that stand for bytes.
        self._letter_of = {text: chr(FIRST_SPECIAL + i) for i, text in enumerate(specials)}
        self._special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else re.compile("(?!)")
        letters = byte_letters()
        self._accents = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}
        self._inside, self._last = (np.zeros(FIRST_SPECIAL + len(specials), np.int64) for _ in range(2))
        for letter in letters:
            self._inside[ord(letter)], self._last[ord(letter)] = vocab[letter], vocab[letter + suffix]
        self._last[FIRST_SPECIAL:] = list(specials.values())
        self.size = max([*vocab.values(), *specials.values()]) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        names = [""] * self.size
        for token, number in [*vocab.items(), *specials.items()]:
            names[number] = token
        self._names = pa.array(names, pa.string())

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many pieces at once, as ``(tokens, starts)``.

        Each round looks up all neighbouring pairs by binary search, and every piece
        merges its pair of lowest rank wherever it stands, from the left. Pieces
        without a pair left leave the round.
        """
        n, nothing = len(starts) - 1, len(self._keys)
        piece = np.repeat(np.arange(n), np.diff(starts))

        def ranks(at: np.ndarray) -> np.ndarray:
            """Rank of the pairs that start at the given places."""
            after = np.minimum(at + 1, len(symbols) - 1)
            pairs = symbols[at] * self.size + symbols[after]
            near = np.minimum(np.searchsorted(self._keys, pairs), nothing - 1)
            known = (self._keys[near] == pairs) & (piece[at] == piece[after]) & (after > at)
            return np.where(known, self._rank[near], nothing)

        rank = ranks(np.arange(len(symbols)))
        done_tokens, done_pieces = [symbols[:0]], [piece[:0]]
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(piece))))
            resting = best == nothing
            done_tokens.append(symbols[resting])
            done_pieces.append(piece[resting])
            symbols, piece, rank, best = (x[~resting] for x in (symbols, piece, rank, best))
            hit = np.flatnonzero(rank == best)
            # In a run such as "aaaa" every second pair merges.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2 == 0]
            symbols[hit] = self._merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, piece, rank = symbols[keep], piece[keep], rank[keep]
            # Only pairs with a merged symbol have changed.
            merged = hit - np.arange(len(hit))
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            rank[changed] = ranks(changed)
        tokens, owner = np.concatenate(done_tokens), np.concatenate(done_pieces)
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text in byte letters."""
        return [piece for piece, _ in self._split(self._normalize(text))]

    def _chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the distinct chunks between white space.

        Chunks are split into pieces together, with a mark between any two: Latin ones
        by one pattern, the rest by the vocabulary's own rules. Chunks that hold a
        special token or the mark go one by one.
        """
        latin, alone = (pc.match_substring_regex(chunks, pattern).to_numpy(zero_copy_only=False)
                        for pattern in (LATIN_CHUNK, "|".join(["\\x00", *map(re.escape, self._letter_of)])))
        ascii_only = pc.string_is_ascii(chunks).to_numpy(zero_copy_only=False)
        english, accented, other = (np.flatnonzero(x & ~alone) for x in (latin & ascii_only, latin & ~ascii_only, ~latin))
        joined = [mark.join(chunks.take(pa.array(at)).to_pylist())
                  for at, mark in ((english, "\n"), (accented, "\n"), (other, " \0 "))]
        pieces, owners = [], []
        for members, found, mark in (
                (english, LATIN_PIECES.findall(joined[0].lower()), "\n"),
                (accented, LATIN_PIECES.findall(joined[1].lower().translate(self._accents)), "\n"),
                (other, self._pieces(joined[2]), byte_letters()[0])):
            found = pa.array(found, pa.string())
            marks = pc.equal(found, mark).to_numpy(zero_copy_only=False)
            pieces.append(found.filter(pa.array(~marks)))
            owners.append(members[np.cumsum(marks)[~marks]] if len(members) else members)
        for at in np.flatnonzero(alone).tolist():
            found = [piece for part in self._special.split(chunks[at].as_py())
                     for piece in ([self._letter_of[part]] if part in self._letter_of else self._pieces(part))]
            pieces.append(pa.array(found, pa.string()))
            owners.append(np.full(len(found), at))
        owner = np.concatenate(owners)
        which, distinct = coded_words(pa.concat_arrays(pieces))
        starts = np.concatenate([[0], np.cumsum(pc.utf8_length(distinct).to_numpy(zero_copy_only=False))]).astype(np.int64)
        letters = np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols = self._inside[letters]
        symbols[starts[1:] - 1] = self._last[letters[starts[1:] - 1]]
        order = np.argsort(owner, kind="stable")
        tokens, starts = take_ragged(*self.merge(symbols, starts), which[order])
        return tokens, starts[np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(chunks)))])]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token numbers of every text; NULL counts as an empty text."""
        chunks, at = split_words(texts, lower=False)
        code, distinct = coded_words(chunks)
        tokens, starts = take_ragged(*self._chunks(distinct), code)
        return pa.ListArray.from_arrays(starts[at].astype(np.int32), tokens.astype(np.int32))

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Token names joined by spaces, as vocabularies without a decoder are read.

        Numbers outside the vocabulary are passed over; NULL gives an empty text.
        """
        flat = tokens.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))])
        real = (flat >= 0) & (flat < self.size)
        starts = np.concatenate([[0], np.cumsum(real)])[ends.astype(np.int64)]
        names = self._names.take(pa.array(flat[real]))
        return pc.binary_join(pa.ListArray.from_arrays(starts.astype(np.int32), names), " ")


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> WordBpe:
    return WordBpe(path)


def encode(text: Column, path: str) -> Column:
    """Token numbers (array of int) of a text column by the vocabulary file ``path``, which every worker can read."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _vocabulary(path).encode(texts)

    return run(text)


def decode(tokens: Column, path: str) -> Column:
    """The text that token numbers stand for."""

    @F.arrow_udf("string")
    def run(numbers: pa.Array) -> pa.Array:
        return _vocabulary(path).decode(numbers)

    return run(tokens)
