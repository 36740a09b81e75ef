"""Default phrases and templates for license detection."""

# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard names and notices of common licenses, by label. Templates that differ from a related license's by one word
# are kept under ten distinct words, so that the default threshold requires every word to match.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "under the BSD License",
        "SPDX-License-Identifier: BSD Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution License"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "mpl-2.0": ["Mozilla Public License 2.0"],
    "reserved": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
