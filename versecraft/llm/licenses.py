"""Licence notices in texts: which family of licences a paragraph names.

A logistic regression over hashed words and word pairs tells licence families, other
licences and ordinary text apart.  It is trained on the usual wordings of notices, on
paragraphs of well-known licences, and on ordinary paragraphs of the corpus.  How sure it
must be is read off all paragraphs that resemble no notice; what it finds is compared with
the family's wordings, and without a close one the family is unknown.

Built-in functions and MLlib only.
"""

from __future__ import annotations

import json
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What the licences of each family are called.
NAMES = {
    "apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 license", "Apache License"),
    "mit": ("MIT License", "MIT", "MIT licence", "Expat License"),
    "bsd": ("BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause", "BSD license", "New BSD License"),
    "gpl": (
        "GNU General Public License, version 3", "GPL-3.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPLv3", "GPLv2", "GPL", "GNU GPL",
        "GNU General Public License",
    ),
    "mpl": ("Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0", "Mozilla Public License"),
    "cc-by": ("CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"),
    "cc-by-sa": ("CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"),
    "cc-by-nc": ("CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 3.0"),
    "unknown": ("license of its owner", "terms of the license agreement", "proprietary license", "license in the LICENSE file"),
}
# How notices name a licence, in English, German, French and Spanish.
FRAMES = (
    "Licensed under the {}", "Licensed under {}", "Released under the {}", "This software is {} licensed", "Distributed under the terms of the {}",
    "SPDX-License-Identifier: {}", "The source code is available under {}", "This work is licensed under a {}", "License: {}",
    "Lizenziert unter {}", "Lizenz: {}", "Veröffentlicht unter der {}", "Dieses Werk steht unter der Lizenz {}",
    "Sous licence {}", "Licence : {}", "Publié sous {}", "Cette œuvre est mise à disposition sous licence {}",
    "Bajo la licencia {}", "Licencia: {}", "Publicado bajo {}", "Esta obra está bajo una licencia {}",
)
# Sentences of the licences themselves, and notices that name none.
SENTENCES = {
    "apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS",
    ),
    "gpl": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "unknown": (
        "All rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados",
        "See the LICENSE file for license terms", "Copyright, all rights reserved by the author", "Siehe Lizenzbedingungen",
    ),
}
# Ordinary uses of the words that notices have.
ORDINARY = (
    "He had no driving license and had to leave the car", "You need a fishing license for this lake", "The pub got a new license to sell beer",
    "The police took away the license of the driver", "A table was reserved for all of us", "All citizens have the same rights and duties",
    "These seats are reserved for guests, and all others are free", "The warranty of the fridge had expired", "Parliament changed the copyright law",
    "Er hat seinen Führerschein und die Lizenz zum Fliegen verloren", "Alle Plätze waren für die Gäste reserviert", "Alle Menschen haben gleiche Rechte",
    "Elle a obtenu sa licence de droit à Lyon", "Toutes les places étaient réservées aux membres", "Todos los asientos estaban reservados",
    "Perdió la licencia de conducir", "Everyone has rights, but the best rooms are reserved for the owner of the house",
)
TEMPLATES = {
    family: [frame.format(name) for frame in FRAMES for name in names] + list(SENTENCES.get(family, ())) for family, names in NAMES.items()
}
# Ordinary paragraphs with these may be notices, so they aren't trained on.
NOTICE_WORDS = "(?i)licen[cs]|lizenz|copyright|reserved|vorbehalten|réservés|reservados|redistribut|hereby granted|warrant|gpl|\\bgnu\\b|\\bbsd|\\bmpl|cc[ -]by|creative commons|mozilla public"
NONE = len(TEMPLATES)  # class number of ordinary text
TRAINING_PARAGRAPHS = 4000  # ordinary paragraphs to train on
PIECE_CHARS = 2000  # longer ordinary paragraphs are cut for training
BUCKETS = 1 << 12  # of words, and as many of word pairs
MIN_SIMILARITY = 0.6  # share of a template's words that a paragraph must have
LEAST_PROBABILITY = 0.5
FALSE_SHARE = 1e-5  # of the paragraphs unlike any template, that may pass for a notice


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, paragraph, text) for each line with a letter or digit."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def features() -> list:
    """Stages that turn ``text`` into marks of its words and word pairs."""
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_marks", binary=True, numFeatures=BUCKETS),
        HashingTF(inputCol="pairs", outputCol="pair_marks", binary=True, numFeatures=BUCKETS),
        VectorAssembler(inputCols=["word_marks", "pair_marks"], outputCol="features"),
    ]


def likeness(words: Column, families: list[str]) -> Column:
    """Share of the words of the closest template of these families that are among ``words``."""
    own = {tuple(sorted(set(re.findall(r"[^\W_]+", t.lower())))) for family in families for t in TEMPLATES[family]}
    templates = F.from_json(F.lit(json.dumps(sorted(own))), "array<array<string>>")
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect(words, t)) / F.size(t)))


def train(ordinary: DataFrame) -> PipelineModel:
    """Pipeline fitted on the templates and about ``TRAINING_PARAGRAPHS`` ordinary paragraphs, chosen by hash.

    ``ordinary`` may hold licence notices by chance; paragraphs with ``NOTICE_WORDS`` are left out.
    """
    spark = ordinary.sparkSession
    notices = [(text, float(i)) for i, texts in enumerate([*TEMPLATES.values(), ORDINARY]) for text in texts]
    notices = spark.createDataFrame(notices, "text STRING, label DOUBLE")
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE_CHARS))
    pieces = ordinary.select(F.explode(F.transform(starts, lambda i: F.substring("text", (i * PIECE_CHARS + 1).cast("int"), F.lit(PIECE_CHARS)))).alias("text"))
    # Different pieces are counted by their hashes, so that only the chosen texts are shuffled.
    place = F.xxhash64("text")
    last = pieces.select(place.alias("h")).distinct().orderBy("h").limit(TRAINING_PARAGRAPHS).agg(F.max("h")).first()[0]
    plain = pieces.where(place <= F.lit(last).cast("long")).distinct().where(~F.col("text").rlike(NOTICE_WORDS))
    rows = notices.withColumn("weight", F.lit(1.0)).unionByName(plain.orderBy("text").select("text", F.lit(float(NONE)).alias("label"), F.lit(1.0).alias("weight")))
    prepared = Pipeline(stages=features()).fit(notices)
    learner = LogisticRegression(regParam=1e-4, maxIter=40, weightCol="weight", family="multinomial", standardization=False)
    return PipelineModel([*prepared.stages, learner.fit(prepared.transform(rows).select("features", "label", "weight").coalesce(1))])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, probability, similarity) for each licence notice.

    ``paragraph`` counts lines from 0; ``family`` is a key of ``TEMPLATES``.  Null, empty
    and blank texts have no notice, repeated rows each give theirs, an empty table gives
    no rows, other columns are ignored.
    """
    rows = paragraphs(docs, id_col, text_col)
    model = train(rows)
    families = list(TEMPLATES)
    scored = model.transform(rows).withColumn("p", vector_to_array("probability")).withColumn(
        "probability", 1 - F.coalesce(F.get("p", F.lit(NONE)), F.lit(0.0))
    )
    best = F.slice("p", 1, NONE)
    likely = scored.where(F.col("probability") > LEAST_PROBABILITY).withColumn("guess", F.array_position(best, F.array_max(best)).cast("int") - 1)
    similarity = F.coalesce(*(F.when(F.col("guess") == i, likeness(F.col("words"), [f])) for i, f in enumerate(families)))
    found = likely.select("doc_id", "paragraph", "guess", "probability", similarity.alias("similarity")).checkpoint()
    least = least_probability(found.where(F.col("similarity") < MIN_SIMILARITY), rows)
    family = F.when(F.col("similarity") >= MIN_SIMILARITY, F.element_at(F.array(*map(F.lit, families)), F.col("guess") + 1))
    return found.where((F.col("similarity") >= MIN_SIMILARITY) | (F.col("probability") > least)).select(
        "doc_id", "paragraph", F.coalesce(family, F.lit("unknown")).alias("family"), "probability", "similarity"
    )


def least_probability(unlike: DataFrame, rows: DataFrame) -> float:
    """What only ``FALSE_SHARE`` of all paragraphs exceed without being like a template.

    ``unlike`` holds those above ``LEAST_PROBABILITY``, which are the top of that distribution.
    """
    n = unlike.count()
    passing = FALSE_SHARE * rows.count()
    if n <= passing:
        return LEAST_PROBABILITY
    return unlike.agg(F.percentile_approx("probability", F.lit(1 - passing / n), F.lit(100_000))).first()[0]
