"""Licence recognition by known sentences and the order in which they occur.

Sentences that are part of a licence or notice are looked up in texts by their
words, so they may be wrapped over lines with comment marks.  Each maps to an
identifier; all other text is ignored.  A licence is
found where the identifiers of its rule follow each other.  Rules are tried in
order, and a rule uses up the sentences that it matches.

Only DataFrame expressions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifier and wording of licence sentences.
SENTENCES = [
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("as-is-software", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("apache-notice", "Licensed under the Apache License, Version 2.0."),
    ("apache-header", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache-copy", "You may obtain a copy of the License at"),
    ("mit-release", "Released under the MIT License."),
    ("mit-licensed", "Licensed under the MIT License."),
    ("gpl-redistribute", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl3-notice", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl2-notice", "This work is licensed under the GNU General Public License, version 2."),
    ("mpl-form", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-short", "Licensed under CC BY 4.0."),
    ("cc-by-sa-short", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-short", "Licensed under CC BY-NC 4.0."),
    ("cc-by-work", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-work", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-work", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("reserved", "All rights reserved."),
]

#: Licence and the sentences that make it up, more specific rules first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is-software"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header", "apache-copy"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("MPL-2.0", ["mpl-form"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
]

_MARK, _MARKS = r"[^\p{L}\p{N}]", r"[^\p{L}\p{N}]++"

#: Sentences begin and end at line ends, at either end of the text and at a stop that white space follows.
_BREAK = rf"(?={_MARK}*?(?:\n|[.!?:]\s|\z))"


def _sentence_pattern() -> str:
    """A pattern whose first group is a known sentence, with any marks and line ends between its words."""
    wordings = sorted((re.findall(r"[^\W_]+", s) for _, s in SENTENCES), key=len, reverse=True)
    known = "|".join(_MARKS.join(words) for words in wordings)
    return rf"(?i)(?:\A{_MARK}*+|(?<=[\p{{L}}\p{{N}}]){_BREAK}{_MARKS})((?:{known})(?![\p{{L}}\p{{N}}])){_BREAK}"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(spark: SparkSession) -> DataFrame:
    """The sentence table: sentence_id, sentence (normalised)."""
    rows = F.array(*[F.struct(F.lit(i).alias("sentence_id"), F.lit(s).alias("wording")) for i, s in SENTENCES])
    return spark.range(1).select(F.inline(rows)).select("sentence_id", normalised(F.col("wording")).alias("sentence"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Documents with licence sentences: doc_id, sentence_ids, licences.

    ``sentence_ids`` are in text order with repeats.  ``licences`` has each
    licence once, in the order of the rules, and is empty if no rule is met.
    Null and empty texts have none.  Rows that repeat an id are read as one
    document.  Other columns are not read.
    """
    sentences = docs.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(_sentence_pattern()), F.lit(1)))
                            .alias("place", "wording")).select("doc_id", "place", normalised(F.col("wording")).alias("sentence"))
    # The table is fixed in the code, so its size is known.
    hits = sentences.join(F.broadcast(known_sentences(docs.sparkSession)), "sentence")
    found = hits.groupBy("doc_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "sentence_id"))), lambda h: h["sentence_id"]).alias("sentence_ids"))
    left = F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|"))
    result, columns = found.withColumn("left", left), []
    for k, (licence, ids) in enumerate(RULES):
        pattern = F.lit("|" + "||".join(ids) + "|")
        columns.append(f"rule_{k}")
        result = result.withColumn(f"rule_{k}", F.when(F.contains("left", pattern), F.lit(licence)))
        result = result.withColumn("left", F.replace("left", pattern, F.lit("/")))
    return result.select("doc_id", "sentence_ids", F.array_distinct(F.array_compact(F.array(*columns))).alias("licences"))
