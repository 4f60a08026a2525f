"""Notice templates for common licences, keyed by SPDX identifier.

Each licence has its usual one-line notices and, where available, the opening text of its header or
licence file. For more precise matching, pass your own full licence texts to ``scan_licenses``.
"""

from __future__ import annotations

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

GNU_LICENSES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

CREATIVE_COMMONS_EDITIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Licences that are matched by title only.
LICENSE_TITLES = {
    "Apache-1.1": "Apache Software License, Version 1.1",
    "Artistic-2.0": "Artistic License 2.0",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CDDL-1.0": "Common Development and Distribution License, Version 1.0",
    "EPL-1.0": "Eclipse Public License 1.0",
    "EPL-2.0": "Eclipse Public License 2.0",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
}

LICENSE_NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", BSD_TERMS),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "Licensed under the Mozilla Public License Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    PROPRIETARY: ("All rights reserved.",),
    **{
        spdx_id: (
            f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"GNU {kind} Public License Version {version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {kind} Public License as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version.",
        )
        for spdx_id, (kind, version) in GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": (
            f"Licensed under CC {code} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} {edition} License.",
        )
        for code, name in CREATIVE_COMMONS_TERMS.items()
        for version, edition in CREATIVE_COMMONS_EDITIONS.items()
    },
    **{
        spdx_id: (title, f"Licensed under the {title}.")
        for spdx_id, title in LICENSE_TITLES.items()
    },
}

TEMPLATES = tuple(
    (spdx_id, notice)
    for spdx_id, notices in LICENSE_NOTICES.items()
    for notice in (*notices, f"SPDX-License-Identifier: {spdx_id}")
)
