"""Token ids of whole texts by a lower-casing word-end BPE tokenizer, with each word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from struct import pack

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words of printable ASCII characters and the letters (and two signs) from À to ÿ.
PLAIN_WORD = re.compile(r"[!-~À-ÿ]+")
#: How the tokenizer splits such a word, in lower case, before looking for pairs to merge.
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: The model's characters for UTF-8 bytes that are no printable Latin-1 characters.
BYTE_CHARACTERS = dict(zip([*range(33), *range(127, 161), 173], range(256, 324), strict=True))
#: Words that a task remembers, about 100 MB.
REMEMBERED_WORDS = 500_000


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def text_encoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit numbers.

    White space separates tokens, so a text's ids are those of its words.  Plain words of western
    European languages are split here and only their parts looked up in the model, which is several
    times faster than the tokenizer's general way for words with other characters.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model

    class Parts(dict):
        def __missing__(self, part: str) -> bytes:
            known = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = packed_ids([token.id for token in model.tokenize(known)])
            self[part] = ids
            return ids

    class Words(dict):
        def __missing__(self, word: bytes) -> bytes:
            text = word.decode()
            if PLAIN_WORD.fullmatch(text) and "<|" not in text:
                ids = b"".join(map(parts.__getitem__, PLAIN_PARTS.findall(text.lower())))
            else:
                ids = packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            self[word] = ids
            return ids

    parts, words = Parts(), Words()

    def encode(text: bytes) -> bytes:
        if len(words) > REMEMBERED_WORDS:
            words.clear()
            parts.clear()
        return b"".join(map(words.__getitem__, text.split()))

    return encode
