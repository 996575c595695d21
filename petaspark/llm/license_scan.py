"""License scans: an exact set-similarity join of text blocks with notices and license texts.

Template words are ordered by how often the corpus uses them, rarest first.  A block that holds
enough of a template must hold one of its first few words in that order (the prefix), so only
blocks around such a word are compared: the rest of the text costs one set lookup a word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.llm.text import utf8_texts

#: Phrases whose words must stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    """A notice or license text, and the phrases that tell it from its like: a block must hold them all."""

    label: str
    text: str
    names: tuple[str, ...]


#: What the Creative Commons licenses add to attribution, short and long.
CC_TERMS = {"": "", "-nc": "-NonCommercial", "-sa": "-ShareAlike", "-nd": "-NoDerivatives",
            "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}
GNU_LICENSES = {"gpl-2.0": ("GNU General Public License", "version 2"), "gpl-3.0": ("GNU General Public License", "version 3"),
                "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
                "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
                "agpl-3.0": ("GNU Affero General Public License", "version 3")}
#: Notices as their licenses ask to state them, and common short ones.
NOTICES = [
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License", "2.0")),
    Template("bsd", "Released under the BSD License", ("BSD License",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
                    " the following conditions are met", ("source and binary forms",)),
    Template("bsd-2-clause", "Released under the BSD 2-Clause License", ("BSD 2-Clause",)),
    Template("bsd-3-clause", "Released under the BSD 3-Clause License", ("BSD 3-Clause",)),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                          " associated documentation files", ("free of charge",)),
    Template("mpl-2.0", "Licensed under the Mozilla Public License, version 2.0", ("Mozilla Public License", "2.0")),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             ("Mozilla Public License", "2.0")),
    *(Template(f"cc-by{short}-4.0", f"Licensed under CC BY{short} 4.0", (f"CC BY{short} 4.0",)) for short in CC_TERMS),
    *(Template(f"cc-by{short}-4.0", f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License",
               (f"Attribution{long} 4.0",)) for short, long in CC_TERMS.items()),
    *(Template(label, f"This work is licensed under the {name}, {version}", (name, version))
      for label, (name, version) in GNU_LICENSES.items()),
    *(Template(label, "This program is free software: you can redistribute it and/or modify it under the terms of the"
                      f" {name} as published by the Free Software Foundation, either {version} of the License, or (at your"
                      " option) any later version", (name, version)) for label, (name, version) in GNU_LICENSES.items()),
]
#: Phrases that only the whole text of each license holds; the texts lie in the folder ``licenses``.
LICENSE_TEXTS = {
    "apache-2.0": "Apache License Version 2.0, January 2004",
    "bsd-3-clause": "Neither the name of",
    "cc0-1.0": "CC0 1.0 Universal",
    "gpl-2.0": "GNU General Public License Version 2, June 1991",
    "gpl-3.0": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mit": "Permission is hereby granted, free of charge",
    "mpl-2.0": "Mozilla Public License Version 2.0",
}
#: Least part of a template's words that a block must hold, in percent.
CONTAINMENT = 80

#: A-Z become a-z; other ASCII characters than letters and digits become spaces.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
FOUND = "struct<n_words:bigint,places:array<bigint>,base:array<string>,added:array<string>,score:double>"


def scan_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def word_frequencies(documents: DataFrame, wanted: frozenset[bytes]) -> Counter:
    """How often all texts use each of the ``wanted`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                total.update(filter(wanted.__contains__, scan_words(text)))
        yield pa.record_batch([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return Counter({bytes(word): n for word, n in counts.collect()})


def all_templates() -> list[Template]:
    """The notices and the whole license texts."""
    folder = files("petaspark.llm") / "licenses"
    return NOTICES + [Template(label, (folder / f"{label}.txt").read_text("utf-8"), (name,)) for label, name in LICENSE_TEXTS.items()]


class Notice(NamedTuple):
    """A template as it is compared: its distinct words, how many words it has, and its names between spaces."""

    label: str
    words: frozenset[bytes]
    length: int
    names: tuple[bytes, ...]


def spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def as_notice(template: Template) -> Notice:
    words = scan_words(template.text.encode())
    return Notice(template.label, frozenset(words), len(words), tuple(spaced(scan_words(n.encode())) for n in template.names))


def needed(words: frozenset[bytes]) -> int:
    """Words of a template that a block must hold."""
    return -(-len(words) * CONTAINMENT // 100)


def prefix_index(notices: list[Notice], frequencies: Counter) -> dict[bytes, list[int]]:
    """The places of notices by each word of their prefixes in the global order."""
    index = defaultdict(list)
    for place, notice in enumerate(notices):
        ordered = sorted(notice.words, key=lambda w: (frequencies[w], w))
        for word in ordered[:len(ordered) - needed(notice.words) + 1]:
            index[word].append(place)
    return dict(index)


def contained(words: list[bytes], notices: list[Notice], index: dict[bytes, list[int]]) -> dict[str, float]:
    """The best containment of each label's notices that some block of the text holds sufficiently and by name.

    For a notice of n words the blocks are the runs of 2n words that begin at multiples of n, so any n
    words in a row lie within one.
    """
    best: dict[str, float] = {}
    if index.keys().isdisjoint(words):
        return best
    blocks = {(place, start) for at, word in enumerate(words) for place in index.get(word, ())
              for start in (at // notices[place].length, at // notices[place].length - 1) if start >= 0}
    for place, start in blocks:
        label, wanted, length, names = notices[place]
        block = words[start * length:(start + 2) * length]
        if len(block) >= needed(wanted) and (shared := len(wanted.intersection(block))) >= needed(wanted):
            line = spaced(block)
            if all(name in line for name in names):
                best[label] = max(best.get(label, 0), shared / len(wanted))
    return best


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> dict[int, str]:
    """The label of the phrase that starts at each word where one does."""
    line, places = spaced(words), {}
    for phrase, label in phrases.items():
        at = line.find(phrase)
        while at >= 0:
            places[line.count(b" ", 0, at)] = label
            at = line.find(phrase, at + 1)
    return places


def scan_licenses(documents: DataFrame, templates: Sequence[Template] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices in every text of ``documents(doc_id, text)``.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``: the number of
    phrases, where the first and the last start, the labels of phrases alone and with those of
    templates, and the highest containment of a template, 0 if none is contained enough.  Words
    are runs of letters, digits and non-ASCII characters.  Null and empty texts have no words and
    no labels.  Repeated rows each have their row; no rows give no rows.
    """
    notices = [as_notice(t) for t in templates or all_templates()]
    spoken = {spaced(scan_words(p.encode())): label for p, label in (phrases or PHRASES).items()}
    index = prefix_index(notices, word_frequencies(documents, frozenset().union(*(n.words for n in notices))))

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8_texts(texts):
            words = scan_words(text)
            places, best = phrase_places(words, spoken), contained(words, notices, index)
            rows.append({"n_words": len(words), "places": sorted(places), "base": sorted(set(places.values())),
                         "added": sorted(best), "score": max(best.values(), default=0.0)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base", pa.list_(pa.string())),
                                         ("added", pa.list_(pa.string())), ("score", pa.float64())]))

    scanned = documents.select("doc_id", found.asNondeterministic()("text").alias("f"))
    return scanned.select("doc_id", "f.n_words", F.size("f.places").cast("long").alias("n_base"),
                          F.array_min("f.places").alias("first_word"), F.array_max("f.places").alias("last_word"),
                          F.array_join("f.base", ",").alias("base_labels"),
                          F.array_join(F.array_sort(F.array_union("f.base", "f.added")), ",").alias("labels"), "f.score")
