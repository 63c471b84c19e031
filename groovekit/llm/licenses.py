"""License statements in texts, found by ordered signature rules.

Texts are normalised to lower-case words with single spaces.  A rule is a pattern over that
form with keywords of which one must be present, so most rules never run on a text.  Where finds
overlap, one that lies inside another gives way, and of two that cross the one whose rule
comes first stays.  Everything runs in built-in Spark functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every place is counted.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keywords of which one must be present, and the license's name and short forms as a pattern over normalised words.
#: The more specific names come first.
NAMES = [
    ("agpl-3.0", "affero|agpl", r"(?:gnu )?affero general public licen[cs]e (?:version |v)?3(?: 0)?|(?:gnu )?agpl ?v?3(?: 0)?"),
    ("agpl", "affero|agpl", r"(?:gnu )?affero general public licen[cs]e|(?:gnu )?agpl"),
    ("lgpl-3.0", "lesser general public|lgpl", r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?3(?: 0)?|(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser general public|lgpl", r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1|(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-2.0", "library general public|lgpl", r"(?:gnu )?library general public licen[cs]e (?:version |v)?2(?: 0)?|(?:gnu )?lgpl ?v?2 0"),
    ("lgpl", "lesser general public|library general public|lgpl", r"(?:gnu )?(?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl"),
    ("gpl-3.0", "general public|gpl", r"(?:gnu )?general public licen[cs]e (?:version |v)?3(?: 0)?|(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2.0", "general public|gpl", r"(?:gnu )?general public licen[cs]e (?:version |v)?2(?: 0)?|(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl", "general public|gpl", r"(?:gnu )?general public licen[cs]e|(?:gnu )?gpl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: licen[cs]e)? (?:version |v)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e (?:version |v)?1 1"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("cc-by-nc-nd", "cc by|cc licen|commons", r"(?:cc|creative commons)(?: licen[cs]e)? by nc nd(?: \d \d)?"),
    ("cc-by-nc-nd", "commons attribution", r"creative commons attribution noncommercial noderivatives(?: \d \d)?"),
    ("cc-by-nc-sa", "cc by|cc licen|commons", r"(?:cc|creative commons)(?: licen[cs]e)? by nc sa(?: \d \d)?"),
    ("cc-by-nc-sa", "commons attribution", r"creative commons attribution noncommercial sharealike(?: \d \d)?"),
    ("cc-by-nc", "cc by|cc licen|commons", r"(?:cc|creative commons)(?: licen[cs]e)? by nc(?: \d \d)?"),
    ("cc-by-nc", "commons attribution", r"creative commons attribution non ?commercial(?: \d \d)?"),
    ("cc-by-nd", "cc by|cc licen|commons", r"(?:cc|creative commons)(?: licen[cs]e)? by nd(?: \d \d)?"),
    ("cc-by-sa", "cc by|cc licen|commons", r"(?:cc|creative commons)(?: licen[cs]e)? by sa(?: \d \d)?"),
    ("cc-by-sa", "commons attribution", r"creative commons attribution share ?alike(?: \d \d)?"),
    ("cc-by", "cc by|cc licen|commons", r"(?:cc|creative commons)(?: licen[cs]e)? by(?: \d \d)?"),
    ("cc-by", "commons attribution", r"creative commons attribution(?: \d \d)?(?: international)? licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "dedication", r"public domain dedication"),
    ("mit-0", "attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("mit", " mit ", r"mit(?: x11)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original) bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"zero clause bsd(?: licen[cs]e)?|0bsd licen[cs]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:version |v)?1 1"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e(?: (?:version |v)?1(?: 0)?)?"),
    ("eupl", "european", r"european union public licen[cs]e(?: (?:version |v)?1 [12])?"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: (?:version )?1 0)?"),
    ("busl-1.1", "business", r"business source licen[cs]e(?: 1 1)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(?: (?:version )?2(?: 0)?)?"),
    ("python-2.0", "python|psf", r"(?:psf|python software foundation|python) licen[cs]e(?: (?:version )?2)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[cs]e(?: (?:version )?1 1)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[cs]e"),
    ("odc-by-1.0", "data", r"open data commons attribution licen[cs]e"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "common", r"common public licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "want", r"do what the f\w* you want to public licen[cs]e"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain"),
    ("proprietary", "licen", r"(?:proprietary|commercial|end user) licen[cs]e(?: agreement)?"),
]

#: How a license is stated, in order of priority, with the confidence it gives.
FORMS = [
    (r"spdx licen[cs]e identifier (?:{})", 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|made available|available|provided) (?:under|with)(?: the terms of)?(?: the| a| an)? (?:{})", 0.95),
    (r"(?:subject to|governed by|covered by)(?: the terms of)?(?: the| a| an)? (?:{})", 0.9),
    (r"(?:see|copy of|terms of|text of|conditions of) the (?:{})", 0.8),
    (r"(?:{})", 0.6),
]

#: Short names that mean a license only where one is stated: label, keywords and pattern.
SHORT_NAMES = [
    ("apache", "apache", r"apache"),
    ("mit", " mit ", r"mit"),
    ("bsd", "bsd", r"bsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("isc", " isc ", r"isc"),
    ("zlib", "zlib", r"zlib"),
    ("mpl-2.0", " mpl", r"mpl ?v?2(?: 0)?"),
    ("mpl-1.1", " mpl", r"mpl ?v?1 1"),
    ("mpl", " mpl ", r"mpl"),
    ("epl-2.0", " epl", r"epl ?v?2(?: 0)?"),
    ("epl-1.0", " epl", r"epl ?v?1(?: 0)?"),
    ("eupl", "eupl", r"eupl(?: ?v?1 [12])?"),
    ("gfdl", "fdl", r"(?:gnu )?g?fdl(?: ?v?1 [123])?"),
    ("bsl-1.0", " bsl 1 0", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl(?: 1 1)?"),
    ("artistic-2.0", "artistic 2 0", r"artistic 2 0"),
    ("python-2.0", " psf |python 2 0", r"psf(?: 2 0)?|python 2 0"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", " ofl", r"ofl(?: 1 1)?"),
    ("odbl-1.0", "odbl", r"odbl(?: ?v?1 0)?"),
    ("odc-by-1.0", "odc by", r"odc by(?: ?v?1 0)?"),
    ("cddl-1.0", "cddl", r"cddl(?: ?v?1 0)?"),
    ("cpl-1.0", " cpl", r"cpl(?: ?v?1 0)?"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("wtfpl", "wtfpl", r"wtfpl"),
]
SHORT_FORMS = [*FORMS[:3], (r"licen[cs]e (?:{})", 0.6), (r"(?:{}) licen[cs]ed", 0.8)]

#: Telling sentences of the licenses' texts and notices, and their addresses: label, keywords, confidence and pattern.
SENTENCES = [
    ("bsl-1.0", "any person or organization obtaining", 0.95, r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsl-1.0", "source language processor", 0.9, r"machine executable object code generated by a source language processor"),
    ("ofl-1.1", "copy of the font software", 0.95, r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl-1.1", "neither the font software", 0.95, r"neither the font software nor any of its individual components"),
    ("mit", "hereby granted free of charge", 0.9, r"permission is hereby granted free of charge(?: to any person obtaining a copy of this software and associated documentation files)?"),
    ("mit", "substantial portions of the software", 0.9, r"this permission notice shall be included in all copies or substantial portions of the software"),
    ("bsd-4-clause", "all advertising materials", 0.9, r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause", "endorse or promote products", 0.9, r"nor the names of its contributors may be used to endorse or promote products"),
    ("bsd", "source and binary forms", 0.9, r"redistribution and use in source and binary forms(?: with or without modification are permitted)?"),
    ("bsd", "redistributions of source code", 0.8, r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form", 0.8, r"redistributions in binary form must reproduce the above copyright notice"),
    ("0bsd", "with or without fee", 0.95, r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("isc", "with or without fee", 0.9, r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "without a written agreement", 0.9, r"for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "alter it and redistribute it freely", 0.95, r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "must not be misrepresented", 0.9, r"the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions", 0.9, r"altered source versions must be plainly marked as such"),
    ("agpl-3.0", "affero", 1.0, r"under the terms of the gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3.0", "network server software", 0.95, r"specifically designed to ensure cooperation with the community in the case of network server software"),
    ("lgpl-3.0", "lesser general public", 1.0, r"under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-3.0", "lesser general public", 0.95, r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lgpl-2.1", "lesser general public", 1.0, r"under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-2.0", "library general public", 1.0, r"under the terms of the gnu library general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "general public", 1.0, r"under the terms of the gnu general public license as published by the free software foundation(?: either)? version 3"),
    ("gpl-2.0", "general public", 1.0, r"under the terms of the gnu general public license as published by the free software foundation(?: either)? version 2"),
    ("gpl-3.0", "free copyleft license", 0.95, r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl", "take away your freedom", 0.8, r"the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change (?:it|the works)"),
    ("gfdl", "modify this document", 0.95, r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "no invariant sections", 0.9, r"with no invariant sections no front cover texts and no back cover texts"),
    ("apache-2.0", "except in compliance with the license", 0.9, r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "agreed to in writing software", 0.9, r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "each contributor hereby grants to you", 0.9, r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache", "apache software foundation", 0.7, r"this product includes software developed (?:by|at) the apache software foundation"),
    ("mpl-2.0", "mozilla", 1.0, r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "copy of the mpl", 0.95, r"if a copy of the mpl was not distributed with this file"),
    ("mpl-1.1", "mozilla", 1.0, r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "eclipse", 1.0, r"made available under the terms of the eclipse public license v? ?2 0"),
    ("epl-1.0", "eclipse", 1.0, r"made available under the terms of the eclipse public license v? ?1 0"),
    ("cpl-1.0", "this common public", 0.95, r"the accompanying program is provided under the terms of this common public license"),
    ("cddl-1.0", "development and distribution", 0.95, r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("unlicense", "unencumbered software", 0.95, r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish", 0.9, r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "as long as the name is changed", 0.9, r"changing it is allowed as long as the name is changed"),
    ("openssl", "openssl project", 0.9, r"this product includes software developed by the openssl project"),
    ("python-2.0", "psf is making python", 0.9, r"psf is making python available to licensee on an as is basis"),
    ("artistic-2.0", "given free software package", 0.9, r"this license establishes the terms under which a given free software package may be copied"),
    ("artistic-1.0", "conditions under which a package", 0.9, r"the intent of this document is to state the conditions under which a package may be copied"),
    ("busl-1.1", "non production use", 0.9, r"make non production use of the licensed work"),
    ("ms-pl", "use of the accompanying software", 0.8, r"this license governs use of the accompanying software"),
    ("odbl-1.0", "database contents license", 0.8, r"individual contents of the database are licensed under the database contents license"),
    ("cc0-1.0", "neighboring rights", 0.9, r"waived all copyright and related or neighboring rights"),
    ("cc0-1.0", "associated a work with this deed", 0.95, r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc-by", "commons attribution", 0.9, r"creative commons attribution \d \d international public license"),
    ("proprietary", "strictly prohibited", 0.8, r"unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "proprietary and confidential", 0.7, r"proprietary and confidential"),
    ("cc-by-nc-nd", "creativecommons", 0.9, r"creativecommons org licenses by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "creativecommons", 0.9, r"creativecommons org licenses by nc sa(?: \d \d)?"),
    ("cc-by-nc", "creativecommons", 0.9, r"creativecommons org licenses by nc(?: \d \d)?"),
    ("cc-by-nd", "creativecommons", 0.9, r"creativecommons org licenses by nd(?: \d \d)?"),
    ("cc-by-sa", "creativecommons", 0.9, r"creativecommons org licenses by sa(?: \d \d)?"),
    ("cc-by", "creativecommons", 0.9, r"creativecommons org licenses by(?: \d \d)?"),
    ("cc0-1.0", "creativecommons", 0.9, r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("apache-2.0", "apache org", 0.9, r"apache org licenses license 2 0"),
    ("mit", "opensource org", 0.9, r"opensource org licenses? mit"),
    ("bsd-3-clause", "opensource org", 0.9, r"opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org", 0.9, r"opensource org licenses? bsd 2 clause"),
    ("agpl-3.0", "gnu org", 0.9, r"gnu org licenses agpl 3 0"),
    ("lgpl-3.0", "gnu org", 0.9, r"gnu org licenses lgpl 3 0"),
    ("gpl-3.0", "gnu org", 0.9, r"gnu org licenses gpl 3 0"),
    ("mpl-2.0", "mozilla org", 0.9, r"mozilla org mpl 2 0"),
]


LONGEST = 64  # words; no signature matches more
RULE = "array<struct<rank: int, label: string, keys: array<string>, sure: double, base: boolean, pattern: string>>"


def signatures() -> list[tuple[str, str, float, bool, str]]:
    """Label, keywords, confidence, whether it is a counted phrase, and pattern; in order of priority."""
    stated = [(label, key, sure, False, form.format(name)) for form, sure in FORMS for label, key, name in NAMES]
    stated += [(label, key, sure, False, form.format(name)) for form, sure in SHORT_FORMS for label, key, name in SHORT_NAMES]
    stated += [(label, key, sure, False, pattern) for label, key, sure, pattern in SENTENCES]
    return stated + [(label, phrase, 0.7, True, phrase) for phrase, label in PHRASES.items()]


def words(text: Column) -> Column:
    """Words in a normalised text, in which a space stands before each."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_words``, the counted phrases (``n_base`` places, ``first_word`` and
    ``last_word`` among them, ``base_labels``), all ``labels`` and a ``score``, the confidence of the
    surest find (0 if there is none).

    Labels are distinct, sorted and comma-joined; positions are word numbers from 0, null without a
    phrase.  A null text counts as empty.  Repeated rows get a row each; other columns are not read.
    """
    table = [
        {"rank": k, "label": label, "keys": keys.split("|"), "sure": sure, "base": base, "pattern": f" (?:{pattern})(?= )"}
        for k, (label, keys, sure, base, pattern) in enumerate(signatures())
    ]
    rules = F.from_json(F.lit(json.dumps(table)), RULE)  # a constant, worked out once
    keys = F.from_json(F.lit(json.dumps(sorted({k for rule in table for k in rule["keys"]}))), "array<string>")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, SEPARATOR, " ")), F.lit(" "))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), plain.alias("plain"),
    )
    rows = rows.withColumn("present", F.filter(keys, lambda k: F.contains(F.col("plain"), k)))
    tried = F.filter(rules, lambda r: F.arrays_overlap(r["keys"], F.col("present")))
    found = F.transform(tried, lambda r: r.withField("hits", F.regexp_extract_all(F.col("plain"), r["pattern"], F.lit(0))))
    found = F.when(F.size("present") > 0, F.filter(found, lambda r: F.size(r["hits"]) > 0))
    rows = rows.select("row", "id", "n_words", "plain", F.explode_outer(found).alias("rule"))
    # The text between the hits of a rule tells where they stand.
    between = F.slice(F.split("plain", F.col("rule.pattern"), -1), F.lit(1), F.size("rule.hits"))
    places = F.zip_with(between, F.col("rule.hits"), lambda gap, hit: F.struct(words(gap).alias("gap"), words(hit).alias("hit")))
    rows = rows.select("row", "id", "n_words", "rule.rank", "rule.label", "rule.sure", "rule.base", F.posexplode_outer(places).alias("k", "place"))
    rows = rows.repartition("row")
    so_far = Window.partitionBy("row", "rank").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("place.gap") + F.col("place.hit")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("place.hit"))

    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False)))
    # Finds that cross another start less than the longest one away from it.
    around = Window.partitionBy("row").orderBy("start").rangeBetween(-LONGEST, LONGEST)
    rows = rows.withColumn("near", F.collect_list(F.when(~F.col("inside"), F.struct("start", "end", "rank"))).over(around))
    prior = lambda o: (o["start"] < F.col("end")) & (o["end"] > F.col("start")) & (o["rank"] < F.col("rank"))
    stays = ~F.col("inside") & ~F.exists("near", prior)

    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return rows.groupBy("row", F.col("id").alias(id_col), "n_words").agg(
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"), joined(F.col("base")).alias("base_labels"),
        joined(F.col("base") | stays).alias("labels"), F.coalesce(F.max(F.when(F.col("base") | stays, F.col("sure"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License statements of every document."""
    return license_statements(spark.read.parquet(f"{tables}/documents.parquet"))
