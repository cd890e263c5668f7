"""Licence notice templates: common names for each licence family and sentences from its standard notice or text."""

NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the AGPL",
        "the AGPLv3",
        "AGPL-3.0",
    ),
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the 3-Clause BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "CC BY",
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GPL",
        "the GPLv3",
        "GPL-3.0",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the LGPL",
        "the LGPLv3",
        "LGPL-2.1",
    ),
    "MIT": ("the MIT License", "the Expat License", "MIT"),
    "MPL": ("the Mozilla Public License", "the Mozilla Public License 2.0", "MPL-2.0"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "the Unlicense"),
}

# Phrases that grant a licence by name, and phrases that mention one without granting it.
GRANTS = (
    "Licensed under {}",
    "This work is licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "Available under {}",
    "SPDX-License-Identifier: {}",
)
MENTIONS = (
    "This is not licensed under {}",
    "The article compares {} with other options",
    "What does {} mean",
)

_FREE_SOFTWARE = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
SENTENCES = {
    "AGPL": (_FREE_SOFTWARE.format("Affero General"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GPL": (_FREE_SOFTWARE.format("General"),),
    "LGPL": (_FREE_SOFTWARE.format("Lesser General"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}


def build_templates() -> list[tuple[str, str]]:
    """Return (family, template) pairs for every combination of grant phrase and name, and every standard sentence."""
    grants = [
        (family, grant.format(name))
        for family, names in NAMES.items()
        for name in names
        for grant in GRANTS
    ]
    return grants + [
        (family, sentence)
        for family, sentences in SENTENCES.items()
        for sentence in sentences
    ]
