"""Training text for the license scanner."""

# Common names for each license family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD": ("BSD 3-Clause License", "BSD 2-Clause License", "BSD License"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU GPL",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL"),
    "MIT": ("MIT License", "MIT Licence"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0"),
    "public-domain": ("CC0 1.0 Universal", "Unlicense"),
}

# Common phrasings of a license grant.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Available under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
)

# Sentences from the public license texts and their standard headers.
STANDARD_SENTENCES = {
    "AGPL": ("SPDX-License-Identifier: AGPL",),
    "Apache": (
        "SPDX-License-Identifier: Apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "GPL": ("SPDX-License-Identifier: GPL",),
    "LGPL": ("SPDX-License-Identifier: LGPL",),
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL": ("SPDX-License-Identifier: MPL",),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Sentences that resemble a notice but do not refer to a known license.
HARD_NEGATIVES = (
    "The pilot was licensed under the rules of the aviation authority.",
    "The prisoner was released under the terms of the amnesty.",
    "Tickets are available under the arches.",
    "A driving license is required for all drivers.",
    "The museum is open to the general public.",
    "They studied at MIT and later ran an Apache server on BSD.",
    "All seats are reserved, and members have equal rights.",
    "Version 2.0 of this work follows version 1.0 and precedes 3.0 and 4.0.",
    "The gnu is a lesser known antelope.",
    "This work is licensed under a special agreement.",
    "Licensed under the Example License, Version 2.0.",
    "Released under the Example Public License.",
    "Distributed under the terms of the contract.",
)


def build_standard_notices() -> list[tuple[str, str]]:
    """Return (family, notice) pairs for every name and grant template, plus standard sentences."""
    grant_notices = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in GRANT_TEMPLATES
    ]
    return grant_notices + [
        (family, text) for family, texts in STANDARD_SENTENCES.items() for text in texts
    ]
