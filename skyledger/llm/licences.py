"""Find open-source and content licences in texts by their sentences.

A text is cut into sentences, which are normalised (lower case, letters, digits and
single spaces). Sentences found in ``SENTENCES`` become identifiers; others are gaps.
Identifier sequences are then matched against ``RULES`` in order: a licence that another
one contains comes after it, and an identifier used by one rule is not used again. A few
unknown sentences may stand inside a sequence. Identifiers that no rule takes up are
reported as ``unmatched``. Lines that name an SPDX identifier count as a statement of that
licence. Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNDER = r"(.* )?(licen[cs]ed|released|distributed|available) under (the )?(terms of )?(the )?"
_FREE = r"this (program|library|software) is free software you can redistribute it and or modify it under the terms of the gnu "
_PUBLISHED = r" general public licen[cs]e( version \d( \d)?)? as published by the free software foundation"

#: Licence sentences as regular expressions over normalised text, by identifier.
SENTENCES = {
    "ApacheRef": _UNDER + r"apache licen[cs]e version 2 0( the licen[cs]e)?( you may not use this file except in compliance with the licen[cs]e)?",
    "ApacheUse": r"you may not use this file except in compliance with the licen[cs]e",
    "ApacheCopy": r"you may obtain a copy of the licen[cs]e at( .*)?",
    "ApacheWarranty": r"(.* )?unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "ApacheSee": r"see the licen[cs]e for the specific language governing permissions and limitations under the licen[cs]e",
    "Gpl2Ref": _UNDER + r"gnu general public licen[cs]e (version |v) ?2( 0)?( only| or later)?",
    "Gpl3Ref": _UNDER + r"gnu general public licen[cs]e (version |v) ?3( 0)?( only| or later)?",
    "Gpl2Free": _FREE + r"general public licen[cs]e as published by the free software foundation either version 2 .*",
    "Gpl3Free": _FREE + r"general public licen[cs]e as published by the free software foundation either version 3 .*",
    "GplFree": _FREE + "(gnu )?general public licen[cs]e.*",
    "Lgpl21Free": _FREE + r"lesser" + _PUBLISHED + r" either version 2 1 .*",
    "Lgpl3Free": _FREE + r"lesser" + _PUBLISHED + r" either version 3 .*",
    "AgplFree": _FREE + r"affero" + _PUBLISHED + r"( either version 3 .*)?",
    "GplWarranty": r"this (program|library|software) is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "GplSee": r"see the gnu (lesser |affero )?general public licen[cs]e for more details",
    "GplCopy": r"you should have received a copy of the gnu (lesser |affero )?general public licen[cs]e along with this .*",
    "MplSubject": r"this source code form is subject to the terms of the mozilla public licen[cs]e v( 2 0)?",
    "MplRef": _UNDER + r"mozilla public licen[cs]e (version |v) ?2 0",
    "MplCopy": r"if a copy of the mpl was not distributed with this file you can obtain one at .*",
    "MitRef": _UNDER + r"mit licen[cs]e",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .*",
    "MitNotice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "MitWarranty": r"the software is provided as is without warranty of any kind.*",
    "MitLiability": r"in no event shall the authors or copyright holders be liable for any claim damages or other liability .*",
    "IscGrant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "IscWarranty": r"the software is provided as is and the author disclaims all warranties .*",
    "IscLiability": r"in no event shall the author be liable for any special direct indirect or consequential damages .*",
    "BsdRef": _UNDER + r"(2|3|two|three) clause bsd licen[cs]e",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "BsdSource": r"(\d )?redistributions? of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "BsdBinary": r"(\d )?redistributions? in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer .*",
    "BsdNames": r"(\d )?neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "BsdWarranty": r"this software is provided by the copyright holders? and contributors? as is .*",
    "BsdLiability": r"in no event shall the copyright (holder|owner)s? or contributors? be liable for any direct indirect incidental .*",
    "CcByNcRef": _UNDER + r"(cc|creative commons) (by nc|attribution noncommercial)( \d \d)?( international)?( public)?( licen[cs]e)?",
    "CcBySaRef": _UNDER + r"(cc|creative commons) (by sa|attribution sharealike)( \d \d)?( international)?( public)?( licen[cs]e)?",
    "CcByRef": _UNDER + r"(cc|creative commons) (by|attribution)( \d \d)?( international)?( public)?( licen[cs]e)?",
    "CcZeroRef": r"(.* )?(cc0|creative commons zero)( 1 0)?( universal)?.*",
}

_GPL_REST = ("GplWarranty", "GplSee", "GplCopy")

#: Licence, the sentences that state it, and those that may follow, in the order in which the rules are tried.
RULES = (
    ("Apache-2.0", ("ApacheRef",), ("ApacheUse", "ApacheCopy", "ApacheWarranty", "ApacheSee")),
    ("LGPL-2.1", ("Lgpl21Free",), _GPL_REST),
    ("LGPL-3.0", ("Lgpl3Free",), _GPL_REST),
    ("AGPL-3.0", ("AgplFree",), _GPL_REST),
    ("GPL-2.0", ("Gpl2Free",), _GPL_REST),
    ("GPL-3.0", ("Gpl3Free",), _GPL_REST),
    ("GPL", ("GplFree",), _GPL_REST),
    ("GPL-2.0", ("Gpl2Ref",), ()),
    ("GPL-3.0", ("Gpl3Ref",), ()),
    ("MPL-2.0", ("MplSubject",), ("MplCopy",)),
    ("MPL-2.0", ("MplRef",), ()),
    ("MIT", ("MitGrant",), ("MitNotice", "MitWarranty", "MitLiability")),
    ("ISC", ("IscGrant",), ("IscWarranty", "IscLiability")),
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdNames"), ("BsdWarranty", "BsdLiability")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary"), ("BsdWarranty", "BsdLiability")),
    ("MIT", ("MitRef",), ()),
    ("BSD", ("BsdRef",), ()),
    ("CC-BY-NC", ("CcByNcRef",), ()),
    ("CC-BY-SA", ("CcBySaRef",), ()),
    ("CC-BY", ("CcByRef",), ()),
    ("CC0-1.0", ("CcZeroRef",), ()),
)

#: Unknown sentences that may stand between two of a licence.
_GAP = r"(?: \| ){0,3}"

#: Words of which every licence sentence has one; other sentences needn't be compared.
_HINT = r"(?i)licen[cs]e|permission|software|warrant|redistribution|creative commons|\bcc0|\bmpl\b|liable"

#: Where sentences end: at a stop, an empty line, or before a line that starts with a capitalised word.
#: Words that often start a line inside a licence's name don't count.
_STOPS = (
    r"[.!?](?=\s|$)|\n[^\p{L}\p{N}\n]*(?=\n)|"
    r"\n(?!\P{L}*(?:Licen[cs]e|Public|General|Lesser|Affero|Free|Foundation|Software|Version)\b)(?=\P{L}*\p{Lu}\p{Ll})"
)
_SPDX = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+)(?:[ \t]+(?:OR|AND)[ \t]+([\w.+-]+))?"


def sentence_identifiers(text: Column) -> Column:
    """Identifiers of a text's sentences in order; the empty string for unknown ones, ``=`` and its name for an SPDX licence."""
    sentences = F.split(F.regexp_replace(text, _SPDX, "\n\nSPDX=$1\n\nSPDX=$2\n\n"), _STOPS)
    candidates = F.transform(
        F.filter(sentences, lambda s: s.rlike(r"\p{L}")),
        lambda s: F.when(s.rlike(r"^\s*SPDX="), F.trim(F.regexp_replace(s, r"\s", "")))
        .when(s.rlike(_HINT), F.lower(F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))),
    )

    def identify(sentence: Column) -> Column:
        found = F.when(sentence.isNull(), "").when(sentence.startswith("SPDX="), F.substring(sentence, 5, 100))
        for name, pattern in SENTENCES.items():
            found = found.when(sentence.rlike(f"^(?:{pattern})$"), name)
        return found.otherwise("")

    return F.filter(F.transform(candidates, identify), lambda i: i != "=")


def match_rules(identifiers: Column) -> Column:
    """Licences of an identifier sequence in order of appearance, repeated ones included."""
    sequence = F.concat(F.lit(" "), F.array_join(F.transform(identifiers, lambda i: F.when(i == "", "|").otherwise(i)), "  "), F.lit(" "))
    for licence, stating, following in RULES:
        pattern = _GAP.join(f" {name} " for name in stating) + "".join(f"(?:{_GAP} {name} )?" for name in following)
        sequence = F.regexp_replace(sequence, pattern, f" ={licence} ")
    sequence = F.regexp_replace(sequence, r" (?:" + "|".join(SENTENCES) + r") ", " =unmatched ")
    return F.regexp_extract_all(sequence, F.lit(r"=(\S+)"), F.lit(1))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences stated in each document's text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, licences (distinct names in order of appearance, empty if
    there is none or the text is NULL) and n_statements (licence statements found,
    repeated ones included). Rows are judged one by one.
    """
    stated = F.coalesce(match_rules(sentence_identifiers(F.col("text"))), F.array().cast("array<string>"))
    both = F.transform(F.array(stated), lambda s: F.struct(F.array_distinct(s).alias("licences"), F.size(s).cast("long").alias("n_statements")))
    return docs.select("doc_id", both[0].alias("found")).select("doc_id", "found.licences", "found.n_statements")

