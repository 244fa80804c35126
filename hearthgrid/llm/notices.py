"""Licence notice text used to train and validate the licence classifier."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """The names used to cite a licence family, and passages from its standard text."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_gnu_family(
    name: str, abbreviation: str, versions: tuple[str, ...]
) -> LicenceFamily:
    names = [f"GNU {name}", f"GNU {abbreviation}", abbreviation]
    for version in versions:
        names += [f"GNU {name}, version {version}", f"{abbreviation}v{version}"]
    header = (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} "
        "as published by the Free Software Foundation"
    )
    return LicenceFamily(
        tuple(names), (header, f"You should have received a copy of the GNU {name}")
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    names = (
        name
        for abbreviation, terms in variants
        for name in (
            f"CC {abbreviation}",
            f"CC {abbreviation} 4.0",
            f"Creative Commons {terms} license",
            f"Creative Commons {terms} 4.0 International License",
            f"creativecommons.org/licenses/{abbreviation.lower()}/3.0",
        )
    )
    return LicenceFamily(tuple(names))


FAMILIES = {
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "MIT": LicenceFamily(
        ("MIT License", "MIT (Expat) license", "opensource.org/licenses/MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
            "SPDX-License-Identifier: MIT",
            "License: MIT",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "3-clause BSD license",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "opensource.org/licenses/ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
            "SPDX-License-Identifier: ISC",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL", ("2", "3")),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", ("2.1", "3")),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", ("3",)),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license", "End User License Agreement"),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Templates for sentences that cite a licence by name.
CITATION_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Text is available under a {}, and additional terms may apply.",
    "Copyright (c) 2019 the authors. Use of this source code is governed by the {}.",
)

# Negative examples: licences outside the listed families, and sentences that resemble a notice.
OTHER_LICENCE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "Open Government Licence, version 3",
    "same license",
    "zlib License",
)
HARD_NEGATIVES = (
    "A driving license is required for all members of the general public.",
    "All seats are reserved, and all rights of way are marked on the map.",
    "Apache Spark version 2.0 was released under great pressure.",
    "Creative work thrives in the commons.",
    "Das Haus mit dem Garten ist für alle, die mit uns kommen.",
    "Permission to enter is granted free of charge to any person under twelve.",
    "Please cc me on the reply, and send it by 4 pm.",
    "The committee defends the rights of all workers.",
    "The domain is open to the public.",
    "The gnu is a large antelope.",
    "The server runs BSD, Apache and Mozilla software.",
    "They studied at MIT and later got a license to teach.",
    "This work is the third version of the source code.",
)
