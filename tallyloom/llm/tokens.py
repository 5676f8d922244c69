"""Encode text as token ids with a pretrained tokenizer."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyloom.llm.batches import get_offsets

ID_BYTES = 4

Encoder = Callable[[pa.Array], pa.Array]

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120
_TRAILING_PUNCTUATION = '.,;:!?")'
_PROBE_TEXT = " Unhappily,  THE cat's 42 naïve\nkittens sat...\ton mats.\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """The JSON ``definition`` of a ``tokenizers`` tokenizer, and its end-of-document token id.

    ``by_word`` is for tokenizers that drop whitespace and split letters from punctuation. They encode a text as
    the concatenation of its words' ids, so each distinct word is encoded once, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Load the file ``name`` from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        vocabulary = cls(definition, end_id, by_word)
        probe = pa.array([_PROBE_TEXT])
        if by_word and vocabulary.encoder()(probe) != cls(definition, end_id).encoder()(
            probe
        ):
            raise ValueError(f"{name} cannot be applied word by word")
        return vocabulary

    def encoder(self) -> Encoder:
        """Return a function that encodes non-null texts as token ids followed by ``end_id``, in little-endian uint32."""
        tokenizer = Tokenizer.from_str(self.definition)
        end_bytes = _pack_ids([self.end_id])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _CachingWordEncoder(tokenizer)
            if self.by_word
            else lambda texts: _encode_full_texts(tokenizer, texts)
        )
        return lambda texts: pc.binary_join_element_wise(encode(texts), end_bytes, b"")


class _CachingWordEncoder(dict[str, bytes]):
    """Encodes texts word by word, using a size-bounded cache of each word's token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._held = 0
        letter_map = _build_letter_normalization_map(tokenizer)
        self._spellings = str.maketrans(letter_map)
        self._letters = frozenset(letter_map)
        self._capitals = {
            c
            for c in letter_map
            if c != c.lower() and letter_map[c] == letter_map.get(c.lower())
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._held > _MAX_CACHE_BYTES:
            self.clear()
            self._held = 0
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = pa.array(
            list(
                map(
                    self.__getitem__,
                    dict_encoded.dictionary.to_numpy(zero_copy_only=False),
                )
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                get_offsets(words), ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def __missing__(self, word: str) -> bytes:
        """Encode an uncached word. Letter-only words skip the normalizer and pre-tokenizer, which cost more than the model."""
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if not (stem and self._letters.issuperset(stem)):
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif len(stem) < len(word):
            return self[stem] + self[word[len(stem) :]]
        elif word[0] in self._capitals:
            return self[word[0].lower() + word[1:]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spellings))
                ]
            )
        self[word] = ids
        self._held += _CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin, Greek or Cyrillic letter that does not split a word to the normalized form the model receives."""
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(0x500))):
        word = (
            tokenizer.normalizer.normalize_str(f"a{letter}a")
            if tokenizer.normalizer
            else f"a{letter}a"
        )
        (first_token, _), *other_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if not other_tokens:
            letter_map[letter] = first_token[1:-1]
    return letter_map


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array([_pack_ids(encoding.ids) for encoding in encodings], pa.binary())


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
