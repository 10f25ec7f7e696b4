"""Public tokenizer files, read once on the driver and initialized lazily on executors."""

import base64
import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from wirewatch.llm.arrays import RaggedArray

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs, which are slow in tiktoken, and newer Unicode characters that libraries differ on.
_UNUSUAL_TEXT_PATTERN = r"[^ ]{500}|\s{500}|[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Encodes whole documents using a Hugging Face ``tokenizers`` file.

    If the file is plain byte-level BPE, ordinary texts take a tiktoken fast path, which produces
    the same ids four times as fast.
    """

    def __init__(self, path: Path):
        self._source = path.read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids without adding special tokens."""
        unusual_mask = pc.match_substring_regex(
            texts, _UNUSUAL_TEXT_PATTERN
        ).to_pylist()
        return [
            (
                np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )
                if is_unusual or not self._fast
                else self._fast.encode_to_numpy(text, allowed_special="all")
            )
            for text, is_unusual in zip(texts.to_pylist(), unusual_mask)
        ]

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        spec = json.loads(self._source)
        if not _is_plain_byte_bpe(spec):
            return None
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # The file encodes non-printable bytes as characters starting at U+0100.
        unicode_to_byte = dict(
            enumerate([*range(33), *range(127, 161), 173], start=256)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        return tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization and merges in token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


class SentencePieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: Path):
        self.name = path.stem
        self._source = path.read_bytes()

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._source)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of byte-fallback tokens, indexed by token id."""
        return np.array(self._model.is_byte(list(range(self._model.get_piece_size()))))

    def encode_words(self, words: list[str]) -> RaggedArray:
        """Return the token ids of each word, encoded with a leading space."""
        encoded = self._model.encode(words, num_threads=1) if words else []
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(encoded), np.uint32), sizes
        )


class TiktokenVocabulary:
    """A byte-level BPE rank file. Tokens that are not valid UTF-8 count as fallback tokens."""

    def __init__(self, path: Path):
        self.name = path.stem
        self._source = path.read_bytes()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._source.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        word_separator = {"\n": len(self.is_fallback)}
        return tiktoken.Encoding(
            self.name,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=word_separator,
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of tokens that contain a partial UTF-8 character, indexed by token id."""
        flags = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            flags[rank] = token.decode(errors="ignore").encode() != token
        return flags

    def encode_words(self, words: list[str]) -> RaggedArray:
        """Return the token ids of each word, encoded with a leading space."""
        lines = "".join([f" {word}\n" for word in words])
        ids = self._encoding.encode_to_numpy(lines, allowed_special="all")
        is_separator = ids == len(self.is_fallback)
        return RaggedArray.of_sizes(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


Vocabulary = SentencePieceVocabulary | TiktokenVocabulary


def load_vocabulary(path: Path) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a SentencePiece model."""
    return (
        TiktokenVocabulary(path)
        if path.suffix == ".tiktoken"
        else SentencePieceVocabulary(path)
    )
