"""Token ids of whole texts with the ``tokenizers`` library, remembering words already encoded."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words of a generation whose ids a worker process remembers.
REMEMBERED_WORDS = 250_000
#: Longest word that is remembered, in characters.
LONGEST_REMEMBERED = 40

#: Punctuation that forms a word part of its own after letters (an apostrophe may belong to them).
_PUNCTUATION = ".,;:!?|#$%&*()-\""
#: Below this character letters have one form and one lower case, whatever stands around them.
_SIMPLE_LETTERS = "\u0100"
#: How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLING = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CONTROLS = re.compile("[\x1c-\x1f]")
_SEPARATING = re.compile("[^\\S\x1c-\x1f]+")
_WORD_START = re.compile(r"(?<=\S)(?= )")

#: Letters, other numerals and white space below ``_SIMPLE_LETTERS``.
_LETTERS, _NUMERALS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: The parts that byte-level tokenizers encode on their own, in text of these characters.
_BYTE_LEVEL_PARTS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMERALS}]+| ?[^{_SPACES}{_LETTERS}{_NUMERALS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_bytes(path: str) -> list[bytes]:
    """The bytes that each token of the byte-level tokenizer file at ``path`` stands for, by id."""
    spelled = {letter: byte for byte, letter in _SPELLING.items()} | {chr(byte): byte for byte in _PRINTABLE}
    tokenizer = Tokenizer.from_file(path)
    return [bytes(map(spelled.__getitem__, tokenizer.id_to_token(i))) for i in range(tokenizer.get_vocab_size())]


def words_with_spaces(text: str) -> list[str]:
    """``text`` cut before every space that follows another character than white space.

    Byte-level tokenizers never join such a space with what stands before it,
    so the parts can be encoded one by one.
    """
    if _SPACE_AFTER_SPACE.search(text):
        return _WORD_START.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def byte_level_parts(text: str) -> list[str]:
    """``text`` cut into parts that byte-level tokenizers encode one by one.

    Western European text is cut as finely as the tokenizer does it, which
    keeps punctuation from making a new word of every one it follows.
    """
    if text.isascii() or max(text) < _SIMPLE_LETTERS:
        return _BYTE_LEVEL_PARTS.findall(text)
    return words_with_spaces(text)


def words_between_spaces(text: str) -> list[str]:
    """The words of ``text`` for tokenizers that drop white space.

    Python also splits at four control characters that Unicode does not count
    as white space.
    """
    return _SEPARATING.split(text) if _CONTROLS.search(text) else text.split()


class WordTokens(dict):
    """Ids of a word as little-endian unsigned 32-bit integers, encoded when first asked for.

    When full, the words become the older generation; those still in use move
    back from there and the others are forgotten with the next one.
    """

    def __init__(self, path: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._splitter, self._model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self._older: dict[str, bytes] = {}
        added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        self._added = {name: array("I", [number]).tobytes() for name, number in added.items()}
        # the longest name wins where several begin; without any, nothing matches
        self._added_names = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        # a tokenizer that drops white space encodes the words between it on their own
        self._split = words_between_spaces if not len(tokenizer.encode(" ", add_special_tokens=False).ids) else byte_level_parts

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if letters.removeprefix(" ").isalpha() and (letters.isascii() or max(letters) < _SIMPLE_LETTERS):
            if len(letters) < len(word):
                return self[letters] + self[word[len(letters):]]
            spelled = word.lower() if self._normalizer else word
            if word.isascii():
                return self._part_ids(spelled.replace(" ", _SPELLING[0x20]))
            return self._part_ids(spelled.encode().decode("latin-1").translate(_SPELLING))
        text = self._normalizer.normalize_str(word) if self._normalizer else word
        return b"".join(self._part_ids(part) for part, _ in self._splitter.pre_tokenize_str(text))

    def _part_ids(self, part: str) -> bytes:
        return array("I", [token.id for token in self._model.tokenize(part)]).tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Ids of the whole text, in which the names of added tokens are text like any other."""
        return b"".join(map(self.__getitem__, self._split(text)))

    def encode(self, text: str) -> bytes:
        """Ids of the whole text.

        The names of added tokens, such as an end-of-text mark, become the ids
        of these tokens; the stretches between them are encoded on their own.
        """
        first, *rest = self._added_names.split(text)
        ids = [self.encode_plain(first)]
        for name, stretch in zip(rest[::2], rest[1::2]):
            ids += [self._added[name], self.encode_plain(stretch)]
        return b"".join(ids)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The process's own encoder for the tokenizer file at ``path``."""
    return WordTokens(path)
