"""Licence recognition by sentences and ordered rules.

Known licence sentences have identifiers.  A sentence is compared by its
words, in lower case and without punctuation, so line breaks and spacing do
not matter; it has to begin and end at a sentence end, a line end, or the
text's.  The identifiers found, in text order, are then matched against rules:
a rule is a sequence of identifiers and fits where they follow each other.  A
rule that fits only inside a longer one does not count, so a licence with three
conditions is not taken for the one with two.

NULL and empty texts have no licence.  Repeated rows are scanned row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlake.llm.words import Block, alphabet, mix, word_blocks

def _free_software(noun: str, kind: str, version: str, first: str = ":", second: str = ",") -> str:
    """The notice that the GNU licences ask for; older versions have semicolons."""
    return (f"This {noun} is free software{first} you can redistribute it and/or modify it under the terms of the GNU {kind} "
            f"as published by the Free Software Foundation{second} either version {version} of the License, or (at your option) any later version.")


# Public licence wording: notices that name a licence, and the sentences of
# short licences.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                          "compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without '
                 "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                 "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                  "disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                "derived from this software without specific prior written permission.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License version 2 as published by the Free Software Foundation.",
    "gpl2-notice": _free_software("program", "General Public License", "2", ";", ";"),
    "lgpl21-notice": _free_software("library", "Lesser General Public License", "2.1", ";", ";"),
    "lgpl3-notice": _free_software("library", "Lesser General Public License", "3"),
    "lgpl3-program": _free_software("program", "Lesser General Public License", "3"),
    "agpl3-notice": _free_software("program", "Affero General Public License", "3"),
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "mpl2-copy-plain": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                   "which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl1-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                   "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-notice": _free_software("program", "General Public License", "3"),
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc0": "Released under CC0 1.0.",
}

#: Licence and the sentence identifiers that state it, in order.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-long", "apache-copy")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-grant",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("GPL-2.0-or-later", ("gpl2-notice",)),
    ("LGPL-2.1-or-later", ("lgpl21-notice",)),
    ("LGPL-3.0-or-later", ("lgpl3-notice",)),
    ("LGPL-3.0-or-later", ("lgpl3-program",)),
    ("AGPL-3.0-or-later", ("agpl3-notice",)),
    ("MPL-2.0", ("mpl2-terms", "mpl2-copy")),
    ("MPL-2.0", ("mpl2-terms", "mpl2-copy-plain")),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-notice",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC0-1.0", ("cc0",)),
)

_WORDS = alphabet(lower=True, letters_only=True)
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?:;\n", np.uint8))


def _index(sentences: dict[str, str]) -> dict[int, dict[int, str]]:
    """Identifiers by number of words and hash."""
    found: dict[int, dict[int, str]] = {}
    for name, sentence in sentences.items():
        block = next(word_blocks(pa.array([sentence]), _WORDS))
        found.setdefault(len(block.hashes), {})[int(block.ngrams(len(block.hashes))[0][0])] = name
    return found


def _sentences_in(block: Block, index: dict[int, dict[int, str]]) -> list[tuple[int, str]]:
    """(word position, identifier) of all known sentences of a block, in order."""
    if not len(block.hashes):
        return []
    ends = np.concatenate([[0], np.cumsum(_ENDS[block.data])])
    breaks = np.ones(len(block.hashes) + 1, bool)  # between a word and the one before it
    breaks[1:-1] = ends[block.starts[1:]] > ends[block.ends[:-1]]
    breaks[block.bounds] = True
    begin = np.flatnonzero(breaks[:-1])
    row_end = block.bounds[np.searchsorted(block.bounds, begin, side="right")]
    found = []
    for length, names in index.items():
        at = begin[begin + length <= row_end]
        at = at[breaks[at + length]]
        if not len(at):
            continue
        whole = block.hashes[at].copy()
        for k in range(1, length):
            whole *= np.uint64(0x9E3779B97F4A7C15)
            whole += block.hashes[at + k]
        whole = mix(whole)
        for i in np.flatnonzero(np.isin(whole, np.array(list(names), np.uint64))):
            found.append((int(at[i]), names[int(whole[i])]))
    return sorted(found)


def match_rules(identifiers: list[str], rules=RULES) -> list[str]:
    """Licences whose identifiers follow each other in ``identifiers``, each
    once, in the order of their first match.  Matches inside longer ones are left out."""
    fits = [(at, at + len(rule), licence) for at in range(len(identifiers)) for licence, rule in rules
            if tuple(identifiers[at : at + len(rule)]) == tuple(rule)]
    inside = lambda a, b: any(x <= a and b <= y and b - a < y - x for x, y, _ in fits)
    return list(dict.fromkeys(licence for a, b, licence in fits if not inside(a, b)))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", sentences=SENTENCES, rules=RULES) -> DataFrame:
    """``key``, ``licenses`` and ``sentences`` (both lists of names, empty where
    nothing is found) for every row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(sentences)
        for batch in batches:
            for block in word_blocks(batch.column(1), _WORDS):
                named: list[list[str]] = [[] for _ in range(block.rows())]
                for at, name in _sentences_in(block, index):
                    named[int(np.searchsorted(block.bounds, at, side="right")) - 1].append(name)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows()),
                    pa.array([match_rules(n, rules) if n else [] for n in named], pa.list_(pa.string())),
                    pa.array(named, pa.list_(pa.string()))], [key, "licenses", "sentences"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, licenses array<string>, sentences array<string>")
