"""License labels by a positional index of rare template words.

The templates are short notices that licenses ask for. An index holds the rarest
words of each, judged over all texts, with their places. Each text's occurrences
of these words vote for where a template would have to begin; enough votes for one
place make a candidate, which counts if the template's key phrase stands there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parley.llm.blocks import LOWER_BYTES, PLAIN_WORDS, Block, Hasher, add_up, blocks, texts_of

#: Phrases that give a label wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, notice, and the phrase without which the notice does not count.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("apache-2.0", "you may not use this file except in compliance with the License", "compliance with the license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
]
RARE_WORDS, LEAST_SHARE = 5, 0.6


def _hashes(block: Block, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = block.spans(PLAIN_WORDS)
    return hasher.ranges(hasher.prefix(block.data), starts, ends), block.owners(starts)


def _phrase(text: str) -> np.ndarray:
    return _hashes(Block([text.encode()]), Hasher(LOWER_BYTES))[0]


def find_phrase(words: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Places where the phrase's words stand in a row within one text."""
    at = np.flatnonzero(words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[(words[at + i] == phrase[i]) & (owner[at + i] == owner[at])]
    return at


def word_rarity(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """ln((texts + 1) / (texts with the word + 1)) for each of the ascending word hashes, over all texts."""
    size = -(-(len(words) + 1) // 32) * 32

    def count(batches):
        total, hasher = np.zeros(size, np.int64), Hasher(LOWER_BYTES)
        for batch in batches:
            total[-1] += len(batch.column("text"))
            for block in blocks(batch.column("text")):
                found, owner = _hashes(block, hasher)
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                real = words[at] == found
                total += np.bincount(np.unique(owner[real] * size + at[real]) % size, minlength=size)
        return total

    total = add_up(texts.select("text"), count)
    return np.log((total[-1] + 1) / (total[: len(words)] + 1)) + 1e-6


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row for each input row with its license labels and where base phrases stand.

    Returns ``doc_id, n_words, n_base, first_word, last_word`` (number, first and
    last start of base phrases, in words from 0) ``, base_labels, labels`` (the
    second with those of matching templates, both sorted and comma-joined) ``, score``:
    the weight share of a template's rare words that fell in place, 1 for a base
    phrase, 0 for none. Null and empty texts have no words and no labels. Repeated
    rows are scanned one by one. Other columns are not read.
    """
    texts = texts_of(documents, id_col, text_col)
    notices = [(label, _phrase(text), _phrase(key)) for label, text, key in templates or TEMPLATES]
    base = [(label, _phrase(text)) for text, label in PHRASES.items()]
    known = np.unique(np.concatenate([words for _, words, _ in notices]))
    rarity = dict(zip(known.tolist(), word_rarity(texts, known).tolist(), strict=True))
    postings = []  # word, template, place, weight
    for t, (_, words, _) in enumerate(notices):
        rarest = sorted(range(len(words)), key=lambda i: (-rarity[int(words[i])], i))[:RARE_WORDS]
        mass = sum(rarity[int(words[i])] for i in rarest)
        postings += [(int(words[i]), t, i, rarity[int(words[i])] / mass) for i in rarest]
    postings.sort()
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(batches):
        hasher = Hasher(LOWER_BYTES)
        index = np.array([p[0] for p in postings], np.uint64)
        template, place, weight = (np.array([p[i] for p in postings]) for i in (1, 2, 3))
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, owner = _hashes(block, hasher)
                sizes = np.bincount(owner, minlength=block.n)
                begin = np.cumsum(sizes) - sizes
                labels, plain, score = [set() for _ in range(block.n)], [set() for _ in range(block.n)], np.zeros(block.n)
                starts = []
                for label, phrase in base:
                    at = find_phrase(words, owner, phrase)
                    starts.append(at)
                    score[owner[at]] = 1
                    for i in set(owner[at].tolist()):
                        plain[i].add(label)
                starts = np.sort(np.concatenate(starts))
                first = np.searchsorted(index, words)
                count = np.searchsorted(index, words, "right") - first
                at = np.repeat(np.arange(len(words)), count)
                post = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                # a vote: this text would have this template from this word on
                vote = np.stack([template[post], at - place[post] + len(words), owner[at]], 1)
                votes, which = np.unique(vote, axis=0, return_inverse=True)
                share = np.bincount(which.ravel(), weights=weight[post], minlength=len(votes))
                for (t, start, i), s in zip(votes[share >= LEAST_SHARE].tolist(), share[share >= LEAST_SHARE].tolist(), strict=True):
                    label, notice, key = notices[t]
                    a = max(start - len(words) - 2, int(begin[i]))
                    b = min(start - len(words) + len(notice) + 2, int(begin[i] + sizes[i]))
                    if len(find_phrase(words[a:b], owner[a:b], key)):
                        labels[i].add(label)
                        score[i] = max(score[i], min(s, 1.0))
                n_base = np.bincount(owner[starts], minlength=block.n)
                edge = np.cumsum(n_base)
                none = n_base == 0
                pick = lambda where: pa.array((starts[np.clip(where, 0, len(starts) - 1)] if len(starts) else np.zeros(block.n, np.int64)) - begin, mask=none)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first_row, block.n), pa.array(sizes), pa.array(n_base), pick(edge - n_base), pick(edge - 1),
                    pa.array([",".join(sorted(x)) for x in plain], pa.string()), pa.array([",".join(sorted(x | y)) for x, y in zip(plain, labels)], pa.string()), pa.array(score)],
                    [c.split()[0] for c in schema.split(", ")])

    return texts.mapInArrow(scan, schema)
