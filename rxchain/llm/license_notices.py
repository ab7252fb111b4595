"""Licence notices in texts, found by compression against known wordings.

Blocks of text around words that speak of licences or rights are candidates.
Each is compressed with zstandard alone and with every template as a raw
dictionary, and templates are ranked by the bytes that they save.  In this order,
the exact differences in words confirm that a stretch of text in these blocks is
the template, whatever lines it is on and whatever is around it.  Templates are short
notices, standard headers and full licence texts.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import read_documents
from rxchain.llm.token_ids import slices

# Usual notices and headers of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
                "option) any later version."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC0-1.0": ["Released under CC0 1.0, no rights reserved."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}
CANDIDATE = r"(?i)licen[sc]e|rights reserved|copyright|permission is hereby|redistribution and use|\bCC0\b"
TELLING = re.compile(CANDIDATE)
MARKS = re.compile(r"[^\w\s]*")
MAX_DIFFERENCE = 0.25
WORD = re.compile(r"[\w.]*\w")
# Templates of so many words are looked up by three words in a row, others by two.
LONG_TEMPLATE = 20
# Characters around a telling word that belong to its block.
REACH = 100
# Lower levels overlook short matches.
LEVEL = 15
MEMO_NOTICES = 1 << 12
NOTICES = "license string, saved long, difference double, changes array<string>"


def license_texts() -> dict[str, list[str]]:
    """The notices and headers of :data:`TEMPLATES` with the full licence texts."""
    found = {name: list(texts) for name, texts in TEMPLATES.items()}
    for path in sorted((Path(__file__).parent / "licences").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    # The permission paragraph of this one often stands alone.
    found["MIT"].append(found["MIT"][-1].split("\n\n")[0])
    return found


class NoticeMatcher:
    """Finds the licence notices of a text."""

    def __init__(self, templates: dict[str, list[str]]):
        import zstandard
        options = {"level": LEVEL, "write_content_size": False, "write_checksum": False}
        self.plain = zstandard.ZstdCompressor(**options)
        self.templates = []
        for name, texts in templates.items():
            for text in texts:
                wording = WORD.findall(text.lower())
                known = zstandard.ZstdCompressionDict(" ".join(wording).encode("utf-8"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                self.templates.append((name, wording, zstandard.ZstdCompressor(**options, write_dict_id=False, dict_data=known)))
        self.places = defaultdict(list)
        for i, (_, wording, _) in enumerate(self.templates):
            size = 3 if len(wording) >= LONG_TEMPLATE else 2
            for place in range(len(wording) - size + 1):
                self.places[tuple(wording[place:place + size])].append((i, place))
        self.memo: dict[tuple, object] = {}

    def once(self, work, *key):
        """``work(*key)``, remembered for copies."""
        if key not in self.memo:
            if len(self.memo) >= MEMO_NOTICES:
                self.memo.clear()
            self.memo[key] = work(*key)
        return self.memo[key]

    def blocks(self, text: str, starts: list[int]):
        """First and last word of each candidate block."""
        first = last = None
        for hit in TELLING.finditer(text):
            if last is None or hit.start() - REACH > last:
                if last is not None:
                    yield bisect_left(starts, first), bisect_left(starts, last)
                first = hit.start() - REACH
            last = hit.end() + REACH
        if last is not None:
            yield bisect_left(starts, first), bisect_left(starts, last)

    def savings(self, block: str) -> dict[int, int]:
        """The templates that shorten the block, with the bytes that they save."""
        data = block.encode("utf-8")
        alone = len(self.plain.compress(data))
        saved = {i: alone - len(primed.compress(data)) for i, (_, _, primed) in enumerate(self.templates)}
        return {i: n for i, n in saved.items() if n > 0}

    def stretches(self, words: list[str]):
        """Template, first and last word of stretches that may be notices."""
        hits = defaultdict(list)
        for k in range(len(words) - 1):
            for size in (2, 3):
                for i, place in self.places.get(tuple(words[k:k + size]), ()) if k + size <= len(words) else ():
                    hits[i].append((k - place, place))
        for i, found in hits.items():
            n = len(self.templates[i][1])
            slack, least = int(n * MAX_DIFFERENCE), max(1, n // 4 - 2 if n >= LONG_TEMPLATE else n // 2 - 1)
            found.sort()
            at = 0
            while at + least <= len(found):
                end = bisect_left(found, (found[at][0] + slack + 1,))
                if end - at < least:
                    at += 1
                    continue
                first, last = (f(found[at:end], key=lambda hit: hit[1]) for f in (min, max))
                start, stop = max(0, first[0]), min(len(words), last[0] + n)
                yield i, start, stop
                at = max(at + 1, bisect_left(found, (stop - slack,)))

    def compare(self, i: int, notice: str) -> dict | None:
        """How a stretch differs from a template; None if by too much."""
        wording, words = self.templates[i][1], WORD.findall(notice.lower())
        steps = [s for s in difflib.SequenceMatcher(None, wording, words, autojunk=False).get_opcodes() if s[0] != "equal"]
        changed = sum(max(b - a, d - c) for _, a, b, c, d in steps) / max(len(wording), len(words), 1)
        return None if changed > MAX_DIFFERENCE else {"difference": changed, "changes": [
            "{} -> {}".format(" ".join(wording[a:b]), " ".join(words[c:d])) for _, a, b, c, d in steps]}

    def match(self, text: str) -> list[dict]:
        """The notices of a text in order, none over another."""
        spans = [m.span() for m in WORD.finditer(text)]
        words, saved = [text[a:b].lower() for a, b in spans], Counter()
        stretches = defaultdict(list)
        for i, start, stop in self.stretches(words):
            stretches[i].append((start, stop))
        # Text that shares no words with any template needs no ranking.
        for begin, end in self.blocks(text, [a for a, _ in spans]) if stretches else ():
            for i, n in self.once(self.savings, " ".join(words[begin:end])).items():
                saved.update({(i, start, stop): n for start, stop in stretches[i] if start < end and stop > begin})
        found = []
        for (i, start, stop), n in saved.most_common():
            # Marks that follow the last word belong to the notice.
            first, last = spans[start][0], MARKS.match(text, spans[stop - 1][1]).end()
            change = self.once(self.compare, i, text[first:last])
            if change:
                found.append((-n, change["difference"], i, start, stop, {
                    "line": text.count("\n", 0, first), "notice": text[first:last], "license": self.templates[i][0], "saved": n} | change))
        taken, kept = bytearray(len(spans)), []
        for _, _, _, start, stop, notice in sorted(found, key=lambda x: x[:5]):
            if not any(taken[start:stop]):
                taken[start:stop] = b"\1" * (stop - start)
                kept.append((start, notice))
        return [notice for _, notice in sorted(kept, key=lambda k: k[0])]


def find_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per notice: ``id``, ``line`` (its first, from 0), ``notice``, ``license``,
    ``saved`` bytes, ``difference`` (share of words) and ``changes``.

    ``saved`` is what the template saves in the blocks of the notice.  Null and empty texts
    have no notices; repeated rows give repeated ones; where templates overlap,
    the one that saves more bytes counts; other columns are ignored.
    """
    known = license_texts() if templates is None else templates

    def examine(batches):
        matcher = NoticeMatcher(known)
        for batch in slices(batches):
            rows = [{"id": row["id"]} | notice for row in batch.to_pylist() for notice in matcher.match(row["text"])]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("id", pa.int64()), ("line", pa.int32()), ("notice", pa.string()), ("license", pa.string()),
                        ("saved", pa.int64()), ("difference", pa.float64()), ("changes", pa.list_(pa.string()))])
    texts = docs.where(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(examine, "id long, line int, notice string, " + NOTICES)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_documents(spark, root)).withColumnRenamed("id", "doc_id")
