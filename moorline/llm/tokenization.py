"""Pretrained tokenizers, shipped to executors and applied to batches of texts."""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from moorline.llm.words import SPACE, text_bytes

# Maps each text to a list of token ids. A null text maps to an empty list.
Encoder = Callable[[pa.Array], pa.LargeListArray]

ENCODER_SLICE_BYTES = 2**22

_ID_LISTS = pa.large_list(pa.uint32())
_WORD_CACHE_SIZE = 400_000

# Tokenizer pipeline steps that never cross the boundaries produced by `_pretokenize`.
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACE]
_SPLIT_BEFORE_SPACE = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPLIT_AND_DROP_SPACE = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Neither pre-tokenizer above splits a run of Latin, Greek or Cyrillic letters.
_PLAIN_WORD = re.compile(f" ?[{''.join(filter(str.isalpha, map(chr, range(0x500))))}]+")

_IS_PUNCTUATION = bytes(byte in b".,:;!?#$%&*" for byte in range(256))

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The content is serialized with the job, so executors don't need access to the file. Texts are
    encoded without BOS/EOS tokens, truncation or padding. Special token strings within a text
    follow the library's default behaviour.
    """

    content: bytes
    is_json: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(path.read_bytes(), path.suffix == ".json")

    @property
    def version(self) -> str:
        """A digest of the file content and the tokenizer library version."""
        library = tokenizers if self.is_json else sentencepiece
        return hashlib.sha256(
            library.__version__.encode() + b"\0" + self.content
        ).hexdigest()

    @property
    def drops_white_space(self) -> bool:
        """Whether the tokenizer is known to ignore the amount and type of whitespace."""
        return self._splits_by(_SPLIT_AND_DROP_SPACE)

    def encoder(self) -> Encoder:
        """Create an encoder intended for a single task running on one core."""
        if not self.is_json:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _make_per_text_encoder(model.encode)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        if self._splits_by(_SPLIT_BEFORE_SPACE, _SPLIT_AND_DROP_SPACE):
            return _CachedWordEncoder(model, self.drops_white_space)
        return _make_per_text_encoder(
            lambda text: model.encode(text, add_special_tokens=False).ids
        )

    def _splits_by(self, *known_pre_tokenizers: list[dict]) -> bool:
        """Check that one of the given pre-tokenizers is used and no earlier step spans words."""
        if not self.is_json:
            return False
        config = json.loads(self.content)
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        pre_tokenizer_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        for step in pre_tokenizer_steps:
            step.pop("trim_offsets", None)
        return (
            all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and pre_tokenizer_steps in known_pre_tokenizers
            and all(_is_self_contained(token) for token in config["added_tokens"])
        )


def _is_self_contained(token: dict) -> bool:
    """Check that an added token is never split, ignores context and can't occur in a plain word."""
    parts, _ = _pretokenize(pa.array([token["content"]]))
    needs_context = token["rstrip"] or token["single_word"]
    is_plain = _PLAIN_WORD.fullmatch(token["content"] + "a")
    return len(parts) == 1 and not needs_context and not is_plain


def _make_per_text_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: pa.array(
        [encode(text or "") for text in texts.to_pylist()], _ID_LISTS
    )


class _CachedWordEncoder:
    """Encodes each distinct word once. Matches full-text encoding but is several times faster.

    The cache keeps the first words seen, which include nearly all frequent words.
    """

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, drops_white_space: bool
    ) -> None:
        self._tokenizer = tokenizer
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._merge = tokenizer.model.tokenize
        self._spelling = [_BYTE_TO_CODE_POINT.get(byte, byte) for byte in range(256)]
        self._dropped = " " if drops_white_space else ""
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LISTS)

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        words, bounds = _pretokenize(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        ids = pa.concat_arrays([self._ids, self._encode(distinct_words[n_cached:])])
        self._words, self._ids = (
            distinct_words[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        ids_by_word = ids.take(dict_encoded.indices[n_cached:])
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(bounds), ids_by_word.values
        )

    def _encode(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word. Plain words need no splitting, so go directly to the merge step."""
        ids, bounds = array("I"), array("q", [0])
        for word in words.to_numpy(zero_copy_only=False):
            if _PLAIN_WORD.fullmatch(
                normalized := self._normalize(word).lstrip(self._dropped)
            ):
                byte_encoded = (
                    normalized.encode().decode("latin-1").translate(self._spelling)
                )
                ids.fromlist([token.id for token in self._merge(byte_encoded)])
            else:
                ids.fromlist(self._tokenizer.encode(word, add_special_tokens=False).ids)
            bounds.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(bounds), np.asarray(ids))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries and return the parts and each text's offsets into them.

    Splits before a space or newline that follows a visible character, after such a newline if a
    letter follows, and between a letter and a punctuation mark. Only characters that can be
    classified directly from their bytes are considered.
    """
    data, text_bounds = text_bytes(texts)
    codes = np.frombuffer(data, np.uint8)
    is_letter = (codes | 32) - ord("a") < 26
    is_punctuation = np.frombuffer(data.translate(_IS_PUNCTUATION), bool)
    ends_visible = (codes > SPACE) & (codes < 127)
    ends_visible[1:] |= (codes[:-1] >= 0xC3) & (codes[:-1] <= 0xDF)
    ends_line = ends_visible[:-1] & (codes[1:] == ord("\n"))
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = ends_line | (ends_visible[:-1] & (codes[1:] == SPACE))
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= ends_line[:-1] & is_letter[2:]
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return parts, np.searchsorted(offsets, text_bounds)
