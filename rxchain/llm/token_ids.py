"""Token ids of whole texts, encoding each distinct word of a batch once.

Byte-pair encoders never merge across white space that follows a word, so a
text's ids are its words' ids in order.  A batch of texts is cut into words,
each distinct word is encoded by the ``tokenizers`` library, and the ids are
gathered back into text order with NumPy.  Texts with runs of white space,
unusual spaces or strings of special tokens go whole through the tokenizer.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space that may not be a word's start for every tokenizer: next to other
# white space, or white space other than the space and the newline.
IRREGULAR_SPACE = r"[ \n]{2}|^ | $|[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# Words on which every regex engine agrees about letters and digits.
PLAIN_WORD = re.compile("[ \n!-~{}]*".format(LATIN[6:]))
MEMO_WORDS = 1 << 18
SLICE_BYTES = 4 << 20


def slices(batches, column: int = 1, size: int = SLICE_BYTES):
    """Cut record batches so that each holds texts of about ``size`` bytes (one
    text at least), which bounds the memory for their ids."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def pretoken_pattern(wording: str):
    """The tokenizer's split pattern for the standard regex module, valid for
    :data:`PLAIN_WORD` only."""
    return re.compile(wording.replace(r"[^\s\p{L}\p{N}]", "[^ \n0-9" + LATIN + "]")
                      .replace(r"[\p{L}]", "[" + LATIN + "]").replace(r"[\p{N}]", "[0-9]")
                      .replace(r"\p{L}", "[" + LATIN + "]").replace(r"\p{N}", "[0-9]"))


# The split pattern that byte-level BPE uses unless its file names another.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes batches of texts with a ``tokenizers`` JSON file.

    No special tokens are added.  A special token's string in a text is that
    token, as the library has it, or ordinary text with ``plain_strings``.
    """

    def __init__(self, path: str, plain_strings: bool = False):
        import json

        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_strings
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = "" if plain_strings else "|".join(re.escape(token.content) for token in added)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.lower = any(n["type"] == "Lowercase" for n in (spec["normalizer"] or {}).get("normalizers", []))
        self.pattern = pretoken_pattern(split)
        self.letters = byte_letters()
        self.memo: dict[str, bytes] = {}

    def word_ids(self, word: str) -> bytes:
        """Ids of one word with the space before it, as 32-bit integers."""
        if not PLAIN_WORD.fullmatch(word):
            return self.whole_ids(word)
        return b"".join(map(self.piece_ids, self.pattern.findall(word.lower() if self.lower else word)))

    def piece_ids(self, piece: str) -> bytes:
        ids = self.memo.get(piece)
        if ids is None:
            text = piece.encode("utf-8").decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            self.memo[piece] = ids
        return ids

    def whole_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (null: empty) and the number of ids of each."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        irregular = pc.match_substring_regex(texts, IRREGULAR_SPACE)
        if self.special:
            irregular = pc.or_(irregular, pc.match_substring_regex(texts, self.special))
        words = pc.split_pattern(pc.if_else(irregular, "", texts), " ")
        irregular = np.flatnonzero(irregular.to_numpy(zero_copy_only=False))
        bounds = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        # A word is encoded with the space before it, a text's first without.
        code = coded.indices.to_numpy().astype(np.int64)
        first = np.arange(len(texts))
        code[bounds[:-1]] = len(coded.dictionary) + first
        known = coded.dictionary.to_pylist()
        ids = [self.word_ids(" " + word) for word in known]
        ids += [self.word_ids(word) for word in words.values.take(pa.array(bounds[:-1])).to_pylist()]
        for i in irregular.tolist():
            ids[len(known) + i] = self.whole_ids(texts[i].as_py())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        taken = sizes[code]
        ends = np.cumsum(taken)
        shift = (np.cumsum(sizes) - sizes)[code] - (ends - taken)
        at = np.repeat(shift, taken) + np.arange(len(shift) and ends[-1])
        total = np.concatenate([[0], ends])
        return flat[at], np.diff(total[bounds])
