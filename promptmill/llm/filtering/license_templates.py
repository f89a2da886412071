"""Default templates for licence detection, labelled by SPDX identifier."""

from importlib.resources import files

# Common notice formats, with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = {
    f"CC-{code}-4.0": (
        f"CC {code} 4.0",
        f"a Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, code.split('-')))} 4.0 International License",
    )
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}
_CREATIVE_COMMONS_TITLES = {
    spdx: name.removeprefix("a ").replace("License", "Public License")
    for spdx, (_, name) in _CREATIVE_COMMONS.items()
}

# Licence names as they appear in notices.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **_CREATIVE_COMMONS,
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)

# Passages used to detect licence excerpts and source file headers.
_PASSAGES = {
    "MIT": _MIT_GRANT,
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "LicenseRef-BSD-Family": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Full licence texts, excluding the optional "how to apply" appendix after the terms.
_FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8").partition(
        "END OF TERMS AND CONDITIONS"
    )[0]
    for file in (files(__package__) / "license_texts").iterdir()
    if file.name.endswith(".txt")
}

# These licences have no file in license_texts. Their full texts are detected by the sentence that names them.
_PREAMBLES = {
    "AGPL-3.0": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software."
    ),
    **{
        spdx: (
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
            f'conditions of this {title} ("Public License").'
        )
        for spdx, title in _CREATIVE_COMMONS_TITLES.items()
        if spdx not in _FULL_TEXTS
    },
}

# Phrases that disambiguate licences with nearly identical text.
DISTINCTIVE_PHRASES = {
    "GPL-2.0": ("under the terms of this General Public License",),
    "GPL-3.0": ("refers to version 3 of the GNU General Public License",),
    "LGPL-2.1": ("this Lesser General Public License",),
    **{spdx: (title,) for spdx, title in _CREATIVE_COMMONS_TITLES.items()},
}

TEMPLATES = (
    *(
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *_PASSAGES.items(),
    *sorted(_FULL_TEXTS.items()),
    *_PREAMBLES.items(),
)

# Template phrases that identify the licence: its names, and the family and version in a GNU header.
_GNU_NAME_FRAGMENTS = (
    *(
        f"the GNU {family} Public License"
        for family in ("General", "Lesser General", "Affero General")
    ),
    *(f"version {version} of the License" for version in ("2", "2.1", "3")),
)
# Match each name together with its preceding word, so that a passing mention is not mistaken for a notice.
_NAME_PREFIXES = sorted({notice.split()[-2] for notice in _NOTICE_TEMPLATES})
NAME_PHRASES = {
    spdx: (
        f"SPDX-License-Identifier: {spdx}",
        *(f"{prefix} {name}" for name in names for prefix in _NAME_PREFIXES),
        *(_GNU_NAME_FRAGMENTS if "GPL" in spdx else ()),
    )
    for spdx, names in _LICENSE_NAMES.items()
}
