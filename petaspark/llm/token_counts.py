"""Token counts by greedy longest match, in one pass over each word and without building pieces.

The vocabulary is a trie with failure links.  Where a node has no child for the next character, its
link leads to the node for what is left after the longest pieces so far are cut off; how many pieces
that pops is known beforehand.  So a word costs one step a character and one a popped piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from petaspark.llm.text import utf8_texts

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_START = "▁"
REMEMBERED_WORDS = 500_000

#: By node: the children, the failure link, and the pieces popped on the way along it.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def read_vocabulary(folder: str | None = None) -> list[str]:
    """The pieces of the tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not any(kind(i) for kind in special)]


def step(automaton: Automaton, node: int, character: str) -> tuple[int, int]:
    """The node after ``character`` and the pieces popped; a character without piece counts its bytes."""
    children, link, popped = automaton
    count = 0
    while character not in children[node]:
        if node == 0:
            return 0, count + len(character.encode())
        count += popped[node]
        node = link[node]
    return children[node][character], count


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """The trie of ``vocabulary`` with its failure links, nearest nodes to the root first."""
    children: list[dict[str, int]] = [{}]
    pieces = set()
    for piece in vocabulary:
        node = 0
        for character in piece:
            if character not in children[node]:
                children[node][character] = len(children)
                children.append({})
            node = children[node][character]
        pieces.add(node)
    automaton = children, [0] * len(children), [0] * len(children)
    _, link, popped = automaton
    level = [0]
    while level:
        below = []
        for node in level:
            for character, child in children[node].items():
                below.append(child)
                if child in pieces:
                    popped[child] = 1
                elif node == 0:
                    popped[child] = len(character.encode())
                else:
                    link[child], more = step(automaton, link[node], character)
                    popped[child] = popped[node] + more
        level = below
    return automaton


def word_tokens(automaton: Automaton, word: str) -> int:
    """How many pieces greedy longest match cuts ``word`` into."""
    _, link, popped = automaton
    node = count = 0
    for character in word:
        node, more = step(automaton, node, character)
        count += more
    while node:
        count += popped[node]
        node = link[node]
    return count


def count_tokens(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row of ``documents(doc_id, text)``.

    A word is what stands between ASCII white space, with a mark for its start.  Null and empty
    texts have no tokens; repeated rows are counted each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value

        class Counts(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = n = word_tokens(automaton, WORD_START + word.decode())
                return n

        known = Counts()
        for batch in batches:
            n_words, n_tokens = [], []
            for text in utf8_texts(batch["text"]):
                words = (text or b"").split()
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pa.record_batch([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                  ["doc_id", "n_words", "n_tokens"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_id}, n_words long, n_tokens long")
