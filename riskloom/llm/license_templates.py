"""Licence statement templates: the names and standard published notices of each licence family."""

from __future__ import annotations

# Any of these phrases followed by a licence name forms a short licence statement.
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Under the terms of",
)

LICENSE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "the GPLv2", "the GPLv3"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "MPL": ("the Mozilla Public License", "the MPL 2.0"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": ("CC0 1.0", "the Unlicense"),
}

NOTICES = {
    "MIT": (
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    ),
    "Apache": (
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ),
    "GPL": (
        "SPDX-License-Identifier: GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License""",
    ),
    "LGPL": (
        "SPDX-License-Identifier: LGPL",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License""",
    ),
    "AGPL": (
        "SPDX-License-Identifier: AGPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License""",
    ),
    "MPL": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Synthetic sentences that use licence vocabulary but grant no licence. They are examples of the unknown class.
HARD_NEGATIVES = (
    "She studied at MIT and then worked on free software.",
    "The Apache server was released under pressure from its users.",
    "A general public meeting is open to any person, free of charge.",
    "Drivers are licensed under the law of their state and must carry a copy of the license.",
    "All seats are reserved, and the rights of the public are subject to the following conditions.",
    "This work was published by the foundation in version 2.0 and is available in the library.",
    "The House of Commons found a creative way to deal with the terms of the international program.",
    "A gnu may be found in the wild, and a lesser kudu too.",
)


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every short licence statement and standard notice."""
    statements = [
        (family, f"{grant} {name}")
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_PHRASES
    ]
    return statements + [
        (family, notice) for family, notices in NOTICES.items() for notice in notices
    ]
