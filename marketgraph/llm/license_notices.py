"""Notice templates for common licence families, and a synthetic training data generator."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Labels for text without a licence notice, and for notices of unrecognised licences.
NO_LICENSE, UNKNOWN = "none", "unknown"

_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is available under the terms of {}.",
    "Use of this source code is governed by {}.",
)

_LICENSE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPL-2.1"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "public-domain": ("CC0 1.0", "the Unlicense"),
    "proprietary": ("a proprietary license",),
}

# Excerpts from the licence texts and their standard headers.
_LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

TEMPLATES = {
    family: (
        *(fmt.format(name) for name in names for fmt in _NOTICE_FORMATS),
        *_LICENSE_EXCERPTS.get(family, ()),
    )
    for family, names in _LICENSE_NAMES.items()
}

# Licences outside the known families. "{}" is a placeholder for a random name.
_OTHER_LICENSE_NAMES = (
    "the {} License",
    "the {} Public License, version 2",
    "the {} {} License, Version 1.0",
    "the {} Software License 2.0",
    "a {} license",
    "{}-3.0",
    "the GNU Free Documentation License",
)

# Ordinary sentences that share vocabulary with licence notices.
_HARD_NEGATIVES = (
    "The pilot lost a license after the accident.",
    "All students have rights.",
    "The seats were reserved for the general public.",
    "The prisoner was released under supervision.",
    "Food was distributed under the old bridge.",
    "They studied at MIT and worked on the Apache server.",
    "Er kam mit der Bahn.",
    "This work is hard, and the project is free of charge.",
    "Version 2.0 of the software is available.",
    "A gnu crossed the commons.",
    "The source code is in this file.",
    "Permission was granted by a licensed doctor.",
    "Mozilla published a creative report on the use of the domain.",
    "The country is governed by the terms of a treaty.",
)
_COMMON_WORDS = (
    "the of and to a in is that it for this with as by are or at be all los des".split()
)


def generate_training_examples(
    spark: SparkSession, per_class: int = 250, seed: int = 0
) -> DataFrame:
    """Generate paragraphs labelled by ``family``, with random filler and word substitutions."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))

    def random_filler(max_words: int) -> list[str]:
        n_words = rng.randint(0, max_words)
        return [
            rng.choice((random_word(), rng.choice(_COMMON_WORDS)))
            for _ in range(n_words)
        ]

    def add_noise(sentence: str) -> str:
        words = sentence.split()
        if len(words) > 12 and rng.random() < 0.5:
            words[rng.randrange(12)] = random_word()
        return " ".join(
            random_filler(rng.choice((0, 0, 30)))
            + words
            + random_filler(rng.choice((0, 0, 30)))
        )

    def random_notice(family: str) -> str:
        excerpts = _LICENSE_EXCERPTS.get(family, TEMPLATES[family])
        return rng.choice(rng.choice((TEMPLATES[family], excerpts)))

    def random_unknown_notice() -> str:
        return rng.choice(_NOTICE_FORMATS).format(
            rng.choice(_OTHER_LICENSE_NAMES).format(random_word(), random_word())
        )

    def random_version() -> str:
        return ".".join(rng.choices("01234", k=rng.randint(1, 4)))

    rows = []
    for _ in range(per_class):
        rows += [(add_noise(random_notice(family)), family) for family in TEMPLATES]
        rows += [(add_noise(random_unknown_notice()), UNKNOWN) for _ in range(2)]
        rows += [
            (add_noise(text), NO_LICENSE) for text in rng.choices(_HARD_NEGATIVES, k=3)
        ]
        rows += [
            (add_noise(random_version()), NO_LICENSE),
            (" ".join(random_filler(200)), NO_LICENSE),
        ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["text", "family"])
    )
