"""Tokenizer files that are read once on the driver and deserialized inside executor tasks."""

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from pricemill.llm.batches import counts_to_offsets

TOKENIZER_LIBRARIES = {
    ".json": tokenizers,
    ".model": sentencepiece,
    ".tiktoken": tiktoken,
}
# A tiktoken rank file includes neither the pre-tokenization regex nor the special token, whose id follows the ranks.
TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"
# The split pattern overflows the stack on whitespace runs far longer than this, so long runs are encoded in chunks.
_LONG_WHITESPACE = re.compile(r"(\s{1000})")

WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 1000
_SPACING_PROBE = "  It's 12,5 %\tof the\r\n\ncafé's  ( «menu» ) !\n"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file for one of the ``TOKENIZER_LIBRARIES``.

    ``ignores_spacing`` declares that the tokenizer splits on whitespace and discards it. A text can then
    be tokenized word by word, so each distinct word needs to be encoded only once.
    """

    content: bytes
    suffix: str
    ignores_spacing: bool = False

    @classmethod
    def load(
        cls, filename: str, directory: str | None = None, ignores_spacing: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in TOKENIZER_LIBRARIES:
            raise ValueError(
                f"{filename} must end in one of {list(TOKENIZER_LIBRARIES)}"
            )
        vocabulary = cls(path.read_bytes(), path.suffix, ignores_spacing)
        if ignores_spacing:
            encode = vocabulary.encoder()
            per_word_tokens = [
                token for word in _SPACING_PROBE.split() for token in encode(word)
            ]
            if path.suffix != ".json" or encode(_SPACING_PROBE) != per_word_tokens:
                raise ValueError(f"the tokens of {filename} depend on white space")
        return vocabulary

    @property
    def digest(self) -> str:
        """Hash of everything that can affect token counts: the file, the library version and ``ignores_spacing``."""
        library = TOKENIZER_LIBRARIES[self.suffix]
        version = f"{library.__name__} {library.__version__} {self.ignores_spacing}\n"
        return hashlib.sha256(version.encode() + self.content).hexdigest()

    def tokenizer(self) -> tokenizers.Tokenizer:
        """Build the tokenizer for a ``.json`` file, disabling any truncation or padding configured in it."""
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a text as token ids without adding special tokens."""
        if self.suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        if self.suffix == ".tiktoken":
            return _build_tiktoken_encoder(self.content)
        tokenizer = self.tokenizer()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps an array of non-null texts to their token counts."""
        if self.ignores_spacing:
            return _CachedTokenCounter(self.tokenizer())
        encode = self.encoder()
        return lambda texts: np.array(
            [len(encode(text)) for text in texts.to_pylist()], np.int64
        )


def _build_tiktoken_encoder(content: bytes) -> Callable[[str], list[int]]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    special_tokens = {END_OF_TEXT: len(ranks)}
    encode = tiktoken.Encoding(
        "ranks",
        pat_str=TIKTOKEN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    ).encode
    return lambda text: [
        token
        for chunk in _LONG_WHITESPACE.split(text)
        for token in encode(chunk, allowed_special="all")
    ]


class _CachedTokenCounter:
    """Counts tokens by summing per-word counts, caching the counts of about ``WORD_CACHE_SIZE`` words."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_string())
        self.counts = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        # Put the cached words first so that their dictionary indices stay stable.
        dict_encoded = pa.concat_arrays(
            [self.words, word_lists.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[len(self.words) :]
        batches = (
            new_words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        counts = np.concatenate([self.counts, *map(self._encode, batches)])
        token_offsets = counts_to_offsets(
            counts[dict_encoded.indices.to_numpy()[len(self.words) :]]
        )
        if len(self.words) < WORD_CACHE_SIZE:
            self.words, self.counts = dict_encoded.dictionary, counts
        return np.diff(token_offsets[word_lists.offsets.to_numpy()])

    def _encode(self, words: list[str]) -> np.ndarray:
        word_ids = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        return np.bincount(np.array(word_ids, np.int64), minlength=len(words))
