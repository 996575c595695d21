"""The methods behind the operators, against plain versions; no Spark."""

import math
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest

from petaspark.llm.differencing import windows_within
from petaspark.llm.jaccard_join import fragment_keys
from petaspark.llm.neighbours import ByteIndexes
from petaspark.llm.perplexity import fit_model, log_probabilities
from petaspark.llm.quality import text_counts
from petaspark.llm.text import shingle_set
from petaspark.llm.token_counts import build_automaton, word_tokens
from petaspark.llm.tokens import PLAIN_WORD, text_encoder, tokenizer_json


def greedy_pieces(word, vocabulary):
    count = at = 0
    while at < len(word):
        ends = [end for end in range(len(word), at, -1) if word[at:end] in vocabulary]
        count += 1 if ends else len(word[at].encode())
        at = ends[0] if ends else at + 1
    return count


def test_automaton_counts_as_greedy_longest_match():
    draw = random.Random(1)
    for _ in range(2000):
        vocabulary = {"".join(draw.choices("abc", k=draw.randint(1, 5))) for _ in range(draw.randint(0, 8))}
        word = "".join(draw.choices("abcé", k=12))
        assert word_tokens(build_automaton(vocabulary), word) == greedy_pieces(word, vocabulary)


def test_linked_sets_share_a_fragment():
    draw, threshold = np.random.default_rng(1), Fraction(85, 100)
    for size in [1, 2, 6, 7, 12, 40, 300]:
        for _ in range(60):
            whole = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
            part = whole[:math.ceil(threshold * len(whole))]
            other = np.unique(np.concatenate([part, draw.integers(0, 2**63, 1).astype(np.uint64)])) if size > 40 else part
            assert set(fragment_keys(whole, threshold)[0]) & set(fragment_keys(other, threshold)[0])


def test_byte_indexes_find_every_code_in_the_radius():
    draw = np.random.default_rng(2)
    code = draw.integers(0, 256, (500, 4)).astype(np.uint8)
    for radius in (0, 5, 11, 32):
        near = np.flatnonzero(np.bitwise_count(code ^ code[7]).sum(1) <= radius)
        assert ByteIndexes(code).within(code[7], radius).tolist() == near.tolist()


def test_model_probabilities_add_up_to_one():
    text = np.frombuffer(b"the cat sat on the mat and the rat sat on the cat " * 3, np.uint8).astype(np.int32)
    grams, counts = np.unique(text[:-2] << 16 | text[1:-1] << 8 | text[2:], return_counts=True)
    levels = fit_model(grams, counts)
    for context in (b"th", b"zz", b"at"):
        ids = (context[0] << 16 | context[1] << 8) + np.arange(256)
        assert np.exp(log_probabilities(levels, ids)).sum() == pytest.approx(1, abs=1e-3)


def test_windows_hold_all_sizes_within_capacity():
    sizes = np.random.default_rng(3).integers(1, 513, 700)
    filled = np.bincount(windows_within(sizes, 2048), sizes)
    assert filled.max() <= 2048 and filled.min() > 1900
    assert windows_within(np.array([2048]), 2048).tolist() == [0]


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    definition = tokenizer_json(os.environ["TOKENIZER_DIR"])
    texts = ["It's GREAT, isn't it? 'sabc 12ab", "Élève ça\tva  ñ", "<|endoftext|> a<|endoftext|>b", "", "x\x01y \x1f z"]
    for text in texts:
        ids = np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert zlib.crc32(text_encoder(definition)(text.encode())) == zlib.crc32(ids)


def test_words_with_latin_letters_get_the_same_ids_from_their_parts():
    from tokenizers import Tokenizer

    definition = tokenizer_json(os.environ["TOKENIZER_DIR"])
    whole, encode = Tokenizer.from_str(definition), text_encoder(definition)
    characters = [chr(c) for c in [*range(0x21, 0x7F), *range(0xA1, 0x180), 0x301]]
    for word in [w for c in characters for w in (c, f"a{c}B", f"É{c}'S1{c}")]:
        assert encode(word.encode()) == np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    assert PLAIN_WORD.fullmatch("Élève's×2")


def test_text_counts():
    assert text_counts(None) == text_counts(b"") == (0, 0, 0, 0, 0)
    assert text_counts("a b c x a b c\né# \n\né# ".encode()) == (9, 11, 2, 1, 6)


def test_short_texts_have_one_shingle():
    assert len(shingle_set(None, 4)) == len(shingle_set(b" \n", 4)) == 0
    assert shingle_set(b"A b", 4).tolist() == shingle_set(b"a  B", 4).tolist()
    assert len(shingle_set(b"a a a a a a", 4)) == 1
