"""License notices in documents, by an exact set-similarity join with notice templates.

A template matches where a run of at most ``ROOM`` times its words, over any line breaks, holds at
least ``threshold`` of its distinct words, with all that name the license (``NAMES``). Where another
template has the same words and more, none of the further ones may stand in the run: a notice for
CC BY-NC is none for CC BY. The join is exact: template words are ordered by how many documents
hold them, rarest first, so a match must hold one of a template's first few words (prefix filter).
Only the words around those are compared.

Next to the templates, phrases mark a license wherever their words stand in a row. Words are
lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters. Null and empty texts have
no words, no labels and score 0.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shroud.llm import hashing
from shroud.session import ship_package

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: License notices by label.
TEMPLATES = {
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "apache": ["licensed under the apache license version 2 0"],
    "gpl": ["this work is licensed under the gnu general public license version 3",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu"],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "cc-by-sa": ["licensed under cc by sa 4 0"],
    "cc-by-nd": ["licensed under cc by nd 4 0"],
    "cc-by-nc-sa": ["licensed under cc by nc sa 4 0"],
    "cc-by-nc-nd": ["licensed under cc by nc nd 4 0"],
    "cc-by": ["licensed under cc by 4 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "all-rights-reserved": ["all rights reserved"],
}
#: Words that tell licenses apart: a template that has them matches only with them.
NAMES = frozenset(["mit", "apache", "gnu", "cc", "by", "nc", "sa", "nd"])
THRESHOLD, ROOM = 0.8, 2


class TemplateIndex:
    """Templates as word sets in one global order, with the words that open each one's prefix."""

    def __init__(self, templates: dict[str, list[str]], threshold: float, frequency: dict[str, int]):
        self.templates = []
        self.prefixes: dict[str, list[int]] = {}
        sets = [frozenset(text.split()) for texts in templates.values() for text in texts]
        for label, texts in sorted(templates.items()):
            for text in texts:
                words = sorted(set(text.split()), key=lambda w: (frequency.get(w, 0), w))
                need = math.ceil(threshold * len(words) - 1e-9)
                for word in words[: len(words) - need + 1]:
                    self.prefixes.setdefault(word, []).append(len(self.templates))
                own = frozenset(words)
                others = frozenset().union(*[s - own for s in sets if s > own])
                self.templates.append((label, own, own & NAMES, others, need, ROOM * len(text.split())))
        self.reach = max((t[-1] for t in self.templates), default=0)

    def match(self, words: list[str], at: int) -> dict[str, float]:
        """The share found of each label's best template that matches around the word at ``at``."""
        found: dict[str, float] = {}
        for template in self.prefixes.get(words[at], ()):
            label, wanted, names, others, need, room = self.templates[template]
            last: dict[str, int] = {}
            barred = -1
            for i in range(max(0, at - room + 1), min(len(words), at + room)):
                if words[i] in others:
                    barred = i
                elif words[i] in wanted:
                    last[words[i]] = i
                    first = max(barred, i - room) + 1
                    held = [w for w, place in last.items() if place >= first]
                    if len(held) >= need and names.issubset(held):
                        found[label] = max(found.get(label, 0.0), len(held) / len(wanted))
        return found


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
    return hashing.words(data, hashing.NOT_ALPHANUMERIC)[2]


def word_frequency(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each of the given words occurs."""
    ship_package(docs.sparkSession)
    wanted = np.sort(_hashes(words))

    def count(batches):
        held = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, _, data, bounds in hashing.blocks(hashing.utf8(batch.column(0))):
                starts, _, found = hashing.words(np.frombuffer(data, np.uint8), hashing.NOT_ALPHANUMERIC)
                place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                at = np.flatnonzero(wanted[place] == found)
                doc = np.searchsorted(bounds, starts[at], side="right")
                held += np.bincount(np.unique(place[at] * (len(bounds) + 1) + doc) // (len(bounds) + 1),
                                    minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(held)], names=["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect()
    by_hash = {r[0]: r[1] for r in rows}
    return {w: by_hash.get(h, 0) for w, h in zip(words, _hashes(words).view(np.int64).tolist())}


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, places of phrases (first word numbers), and labels with their scores.

    ``places`` lists the first word of every phrase found, ``phrase_labels`` their labels, and
    ``matches`` the labels of matching templates with the share of the template found.
    """
    vocabulary = sorted({w for texts in templates.values() for text in texts for w in text.split()})
    index = TemplateIndex(templates, threshold, word_frequency(docs, vocabulary, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    openings = sorted(index.prefixes.keys() | {p.split()[-1] for p in phrases})
    wanted = np.sort(_hashes(openings))
    endings = [(p.encode().split(), label) for p, label in phrases.items()]
    opening, reach = {w.encode() for w in index.prefixes}, index.reach
    fold = bytes(32 if b in hashing.NOT_ALPHANUMERIC else b + 32 if 65 <= b < 91 else b for b in range(256))

    def scan(batches):
        for batch in batches:
            rows = []
            for first, last, data, bounds in hashing.blocks(hashing.utf8(batch.column(1))):
                starts, ends, hashes = hashing.words(np.frombuffer(data, np.uint8), hashing.NOT_ALPHANUMERIC)
                word_bounds = np.searchsorted(starts, bounds)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                at = np.flatnonzero(wanted[place] == hashes)
                docs_of = np.searchsorted(bounds, starts[at], side="right") - 1
                found = [([], set(), {}) for _ in range(last - first)]
                for i, doc in zip(at.tolist(), docs_of.tolist()):
                    places, labels, matches = found[doc]
                    for words, label in endings:
                        begin = i - len(words) + 1
                        if begin >= word_bounds[doc] and data[starts[begin] : ends[i]].translate(fold).split() == words:
                            places.append(begin - int(word_bounds[doc]))
                            labels.add(label)
                    low, high = max(i - reach, int(word_bounds[doc])), min(i + reach, int(word_bounds[doc + 1]))
                    if data[starts[i] : ends[i]].translate(fold) in opening:
                        words = data[starts[low] : ends[high - 1]].translate(fold).decode().split(" ")
                        before = len(data[starts[low] : starts[i]].translate(fold).split())
                        for label, share in shared.value.match([w for w in words if w], before).items():
                            matches[label] = max(share, matches.get(label, 0.0))
                rows += [(int(n), *f) for n, f in zip(np.diff(word_bounds), found)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([sorted(r[1]) for r in rows], pa.list_(pa.int64())),
                pa.array([sorted(r[2]) for r in rows], pa.list_(pa.string())),
                pa.array([sorted(r[3].items()) for r in rows], pa.map_(pa.string(), pa.float64())),
            ], names=[id_col, "n_words", "places", "phrase_labels", "matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, places array<long>, phrase_labels array<string>, matches map<string,double>")
