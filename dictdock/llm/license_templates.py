"""Licence notice templates by family, plus negative examples for training the classifier."""

# Excerpts from standard licence notices, each of which identifies its family.
CLAUSES = {
    "agpl": [
        "licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "you should have received a copy of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "apache": [
        "licensed under the Apache License, Version 2.0",
        "you may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Apache License, Version 2.0; you may not use this file except in compliance with the License",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "boost": [
        "permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",
    ],
    "bsd": [
        "redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistributions of source code must retain the above copyright notice",
        "use of this source code is governed by a BSD-style license",
        "under the BSD 3-Clause License",
        "under the BSD license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "licensed under a Creative Commons Attribution 4.0 International License",
        "licensed under CC BY",
        "https://creativecommons.org/licenses/by/4.0/",
    ],
    "cc-by-nc": [
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "licensed under CC BY-NC",
        "licensed under CC BY-NC-SA",
        "licensed under CC BY-NC-ND",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ],
    "cc-by-nd": [
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "licensed under CC BY-ND",
        "https://creativecommons.org/licenses/by-nd/4.0/",
    ],
    "cc-by-sa": [
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "text is available under the Creative Commons Attribution-ShareAlike License",
        "licensed under CC BY-SA",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ],
    "epl": [
        "the accompanying materials are made available under the terms of the Eclipse Public License",
    ],
    "gfdl": [
        "modify this document under the terms of the GNU Free Documentation License",
        "GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ],
    "gpl": [
        "licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "you should have received a copy of the GNU General Public License",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "isc": [
        "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ],
    "lgpl": [
        "licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "you should have received a copy of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "mit": [
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions of the Software",
        "under the MIT License",
        "under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "this Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "ofl": [
        "permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software",
        "this Font Software is licensed under the SIL Open Font License",
    ],
    "proprietary": [
        "all rights reserved",
        "no part of this publication may be reproduced without prior written permission",
        "unauthorized copying of this file, via any medium, is strictly prohibited",
        "proprietary and confidential",
        "alle Rechte vorbehalten",
        "tous droits réservés",
        "todos los derechos reservados",
    ],
    "public-domain": [
        "this is free and unencumbered software released into the public domain",
        "has waived all copyright and related or neighboring rights to this work",
        "dedicated to the public domain",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}


def _gnu_aliases(abbreviation: str, title: str, *versions: str) -> list[str]:
    patterns = ("{0}v{2}", "{0} v{2}", "{0}-{1}-only", "{0}-{1}-or-later")
    versioned_aliases = (
        pattern.format(abbreviation, version, version[0])
        for version in versions
        for pattern in patterns
    )
    return [
        abbreviation,
        f"GNU {abbreviation}",
        f"GNU {title} Public",
        *versioned_aliases,
    ]


def _creative_commons_aliases(*variants: tuple[str, str]) -> list[str]:
    editions = ("2.0 Generic", "3.0 Unported", "4.0 International")
    titles = (
        f"Creative Commons {title} {edition}"
        for _, title in variants
        for edition in editions
    )
    return [
        *(
            f"CC {abbreviation}{version}"
            for abbreviation, _ in variants
            for version in ("", " 3.0", " 4.0")
        ),
        *titles,
    ]


# Aliases for each licence family, without the "License" suffix.
LICENSE_ALIASES = {
    "agpl": _gnu_aliases("AGPL", "Affero General", "3.0"),
    "apache": ["Apache", "Apache-2.0", "Apache Software"],
    "boost": ["Boost Software", "BSL-1.0"],
    "bsd": [
        "BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
        "Simplified BSD",
        "New BSD",
    ],
    "cc-by": _creative_commons_aliases(("BY", "Attribution")),
    "cc-by-nc": _creative_commons_aliases(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
    ),
    "cc-by-nd": _creative_commons_aliases(
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs")
    ),
    "cc-by-sa": _creative_commons_aliases(
        ("BY-SA", "Attribution-ShareAlike"), ("BY-SA", "Attribution-Share Alike")
    ),
    "epl": ["Eclipse Public", "EPL-1.0", "EPL-2.0"],
    "gfdl": ["GNU Free Documentation", "GNU FDL", "GFDL", "GFDL-1.3-or-later"],
    "gpl": _gnu_aliases("GPL", "General", "2.0", "3.0"),
    "isc": ["ISC"],
    "lgpl": [
        *_gnu_aliases("LGPL", "Lesser General", "2.1", "3.0"),
        "GNU Library General Public",
    ],
    "mit": ["MIT", "Expat"],
    "mpl": ["Mozilla Public", "MPL", "MPL-1.1", "MPL-2.0"],
    "ofl": ["SIL Open Font", "Open Font", "OFL-1.1"],
    "public-domain": ["CC0", "CC0-1.0", "Unlicense"],
}

# Phrases that grant a named licence. Each negated grant differs from one of these only by its negation prefix.
GRANTS = [
    "{} License",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "released under {}",
    "licensed under the {} License",
    "licensed under a {} licence",
    "licensed under {} or another",
    "available under that or {}",
    "distributed under that or the {} License",
    "under the terms of the {} License",
]
NEGATED_GRANTS = [
    f"{negation} {grant}"
    for negation in ("not", "is not", "no longer")
    for grant in GRANTS
    if "under" in grant
]

TEMPLATES = {
    family: list(
        dict.fromkeys(
            [
                *clauses,
                *(
                    grant.format(alias)
                    for alias in LICENSE_ALIASES.get(family, ())
                    for grant in GRANTS
                ),
            ]
        )
    )
    for family, clauses in CLAUSES.items()
}

# Generic sentences that can accompany any licence notice and do not identify a family.
BOILERPLATE = [
    "see the file LICENSE in the root of this project for more details",
    "this program is free software: you can redistribute it and/or modify it",
    "you may copy it under the terms as published by the Free Software Foundation",
    "either version 2 of the License, or (at your option) any later version",
    "the software is provided as is, without warranty of any kind, including but not limited to fitness for a purpose",
    "it is distributed in the hope that it will be useful, but these files are not supported any longer",
    "this work is copyright of the authors, and no warranty is given",
]

# Synthetic sentences that resemble notices but belong to no family. Used as training examples for the unknown class.
HARD_NEGATIVES = [
    "this work is licensed under the terms of a separate agreement",
    "released under the Example Public License, version 2.0",
    "licensed under the Open Data License",
    "you may obtain a copy of the report at the front desk",
    "a driving license is granted to any person who passes the test",
    "the general public may use the library free of charge",
    "all seats are reserved, and the rights of all members are equal",
    "she studied at MIT under the terms of a scholarship",
    "the Apache people and the public domain of the state",
    "version 4.0 of this software is available in source and binary forms",
    "SPDX-License-Identifier: Example-1.0",
    "the MIT campus runs the Apache server on BSD",
    "he will go to either Harvard or MIT",
]
