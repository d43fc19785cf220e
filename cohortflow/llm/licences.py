"""Licence statements in texts, recognised sentence by sentence, in DataFrame operations only.

Texts are cut into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match the text's sequence of identifiers; each takes what it
matches, so a general rule sees only what more specific ones left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import read

# Normalised sentences of common licence notices, by identifier.
SENTENCES = {
    "apache2": ["licensed under the apache license version 2.0",
                "licensed under the apache license version 2.0 the license"],
    "apache_use": ["you may not use this file except in compliance with the license"],
    "mit": ["released under the mit license", "licensed under the mit license", "mit license",
            "the mit license", "the mit license mit", "this project is licensed under the mit license"],
    "mit_grant": ["permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files the software to deal in the software "
                  "without restriction including without limitation the rights to use copy modify merge "
                  "publish distribute sublicense and or sell copies of the software and to permit persons "
                  "to whom the software is furnished to do so subject to the following conditions",
                  "permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files the software to deal in the software "
                  "without restriction"],
    "mit_notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "isc_grant": ["permission to use copy modify and or distribute this software for any purpose with or "
                  "without fee is hereby granted provided that the above copyright notice and this "
                  "permission notice appear in all copies",
                  "permission to use copy modify and distribute this software for any purpose with or "
                  "without fee is hereby granted provided that the above copyright notice and this "
                  "permission notice appear in all copies"],
    "isc": ["isc license", "the isc license", "licensed under the isc license"],
    "zero_grant": ["permission to use copy modify and or distribute this software for any purpose with or "
                   "without fee is hereby granted"],
    "gpl3": ["this work is licensed under the gnu general public license version 3",
             "licensed under the gnu general public license version 3"],
    "gpl2": ["licensed under the gnu general public license version 2"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v",
            "this source code form is subject to the terms of the mozilla public license version 2.0",
            "licensed under the mozilla public license version 2.0"],
    "public": ["this is free and unencumbered software released into the public domain"],
    "by": ["licensed under cc by 4.0", "this work is licensed under cc by 4.0"],
    "by_sa": ["licensed under cc by sa 4.0", "this work is licensed under cc by sa 4.0"],
    "by_nc": ["licensed under cc by nc 4.0", "this work is licensed under cc by nc 4.0"],
    "cc0": ["cc0 1.0 universal", "released under cc0 1.0"],
    "bsd_grant": ["redistribution and use in source and binary forms with or without modification are "
                  "permitted provided that the following conditions are met"],
    "bsd_source": ["redistributions of source code must retain the above copyright notice this list of "
                   "conditions and the following disclaimer"],
    "bsd_binary": ["redistributions in binary form must reproduce the above copyright notice this list of "
                   "conditions and the following disclaimer in the documentation and or other materials "
                   "provided with the distribution"],
    "bsd_name": ["neither the name of the copyright holder nor the names of its contributors may be used to "
                 "endorse or promote products derived from this software without specific prior written "
                 "permission"],
    "reserved": ["all rights reserved"],
}
# The GNU licences share one notice: "you can redistribute it ... under the terms of the <name> as published
# by the Free Software Foundation", then the version, in the same sentence or after a semicolon.
GNU_NAMES = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license",
             "agpl": "gnu affero general public license"}
GNU_VERSIONS = ["2", "2.1", "3"]
# Licences by what a text's identifiers must contain, the most specific first.
RULES = [
    ("Apache-2.0", "<apache2>(<apache_use>)?"),
    ("MIT", "<mit>(<copyright>)?(<reserved>)?(<mit_grant>)?(<mit_notice>)?|"
            "(<copyright>)?(<reserved>)?<mit_grant>(<mit_notice>)?"),
    ("ISC", "<isc>(<copyright>)?(<reserved>)?(<isc_grant>)?|(<copyright>)?<isc_grant>"),
    ("0BSD", "(<copyright>)?<zero_grant>"),
    *((f"{name.upper()}-{version if '.' in version else version + '.0'}-{end}", f"<{name}_terms><{kind}_{version}>")
      for name in GNU_NAMES for version in GNU_VERSIONS for end, kind in [("or-later", "later"), ("only", "only")]),
    ("GPL-3.0-only", "<gpl3>"),
    ("GPL-2.0-only", "<gpl2>"),
    ("MPL-2.0", "<mpl>"),
    ("Unlicense", "<public>"),
    ("BSD-3-Clause", "(<copyright>)?(<reserved>)?<bsd_grant>(<copyright>)?(<bsd_source>)?(<bsd_binary>)?<bsd_name>"),
    ("BSD-2-Clause", "(<copyright>)?(<reserved>)?<bsd_grant>(<bsd_source>)?(<bsd_binary>)?"),
    ("CC-BY-NC-4.0", "<by_nc>"),
    ("CC-BY-SA-4.0", "<by_sa>"),
    ("CC-BY-4.0", "<by>"),
    ("CC0-1.0", "<cc0>"),
    ("All-rights-reserved", "(<copyright>)?<reserved>"),
]
# Every known sentence has one of these words, so other texts need no cutting.
_HINT = "(?i)licen[sc]e|copyright|permi[st]|redistribut|cc0|rights reserved|unencumbered"
_WRAPPED = 50           # characters of a line from which on its end may lie within a sentence


def _known_sentences() -> dict[str, str]:
    """The identifiers that each known sentence stands for."""
    known = {text: f"<{name}>" for name, texts in SENTENCES.items() for text in texts}
    for version in GNU_VERSIONS:
        later = f"either version {version} of the license or at your option any later version"
        only = f"version {version} of the license"
        known |= {later: f"<later_{version}>", only: f"<only_{version}>"}
        for name, title in GNU_NAMES.items():
            terms = f"you can redistribute it and or modify it under the terms of the {title}"
            published = "as published by the free software foundation"
            known |= {f"{terms} {published}": f"<{name}_terms>",
                      f"{terms} {published} {later}": f"<{name}_terms><later_{version}>",
                      f"{terms} {published} {only}": f"<{name}_terms><only_{version}>",
                      f"{terms} version {version} {published}": f"<{name}_terms><only_{version}>"}
    return known


def _identifier(sentence: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in _known_sentences().items() for x in pair])
    # "This program", "this library" or a name may be what is free software.
    sentence = F.regexp_replace(sentence, "^.{1,80} is free software (?=you can redistribute it)", "")
    return F.when(sentence.rlike("^copyright( c)? [0-9]{4}"), "<copyright>").otherwise(
        F.try_element_at(known, sentence))


def _unwrapped(text: Column) -> Column:
    """Long lines joined with the next, unless that is empty or starts like a known sentence."""
    starts = sorted({"[^a-z0-9]+".join(sentence.split()[:3]) for sentence in _known_sentences()}
                    | {"copyright[^a-z0-9]+(?:c[^a-z0-9]+)?[0-9]{4}"})
    return F.regexp_replace(text, f"(?i)(?<=[^\\r\\n]{{{_WRAPPED}}})\\r?\\n(?![^a-z0-9\\r\\n]*"
                                  f"(?:[\\r\\n]|{'|'.join(starts)}))", " ")


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and ``sentence_ids`` of each text with a known licence sentence.

    A sentence ends at ``.``, ``!``, ``?`` or ``;`` before white space, and at the end of a line that
    is short or stands before an empty line or a known sentence; so wrapped notices, also in comments,
    are read whole. Case, punctuation and spacing do not count. ``licences`` holds each licence once, in the order of the
    rules, and is empty if no rule fits. Null texts and texts without such sentences have no row.
    """
    plain = lambda s: F.trim(F.regexp_replace(F.regexp_replace(
        F.lower(s), "[^a-z0-9.]+|[.](?![0-9])", " "), " +", " "))
    sentences = F.filter(F.split(_unwrapped(F.col("text")), "[\\r\\n]+|(?<=[.!?;])\\s+"), lambda s: s.rlike(_HINT))
    found = (docs.select("doc_id", "text").filter(F.col("text").rlike(_HINT))
             .select("doc_id", F.array_join(F.transform(sentences, lambda s: _identifier(plain(s))), "")
                     .alias("sentence_ids"))
             .filter("sentence_ids != ''")
             .select("doc_id", "sentence_ids", F.col("sentence_ids").alias("rest")))
    for k, (_, rule) in enumerate(RULES):
        found = found.withColumns({f"rule_{k}": F.col("rest").rlike(rule),
                                   "rest": F.regexp_replace("rest", rule, " ")})
    licences = F.array_compact(F.array(*[F.when(F.col(f"rule_{k}"), name)
                                         for k, (name, _) in enumerate(RULES)]))
    return found.select("doc_id", licences.alias("licences"), "sentence_ids")


def licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in the texts of ``documents``."""
    return find_licences(read(spark, base_dir, "documents"))
