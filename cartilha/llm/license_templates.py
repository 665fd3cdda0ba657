"""Text templates matched by the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies the license ``label``. Matching ignores case and punctuation."""

    name: str
    label: str
    text: str


# Names of the three most common licenses.
BASE_PHRASES = (
    Template("mit name", "mit", "MIT License"),
    Template("apache name", "apache", "Apache License"),
    Template("gpl name", "gpl", "General Public License"),
)

# Names and short notices for other licensing terms.
OTHER_PHRASES = (
    Template("agpl name", "agpl", "Affero General Public License"),
    Template("lgpl name", "lgpl", "Lesser General Public License"),
    Template("mpl name", "mpl", "Mozilla Public License"),
    Template("epl name", "epl", "Eclipse Public License"),
    Template("bsd name", "bsd", "BSD License"),
    Template("isc name", "isc", "ISC License"),
    Template("creative commons name", "cc", "Creative Commons Attribution"),
    Template("cc-by mark", "cc-by", "CC BY 4.0"),
    Template("cc-by-nc mark", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd mark", "cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa mark", "cc-by-sa", "CC BY-SA"),
    Template("cc0 mark", "cc0", "CC0 1.0"),
    Template("rights reserved", "all-rights-reserved", "All rights reserved"),
)

# Standard grants and notices that identify a public license even when it is not named.
PASSAGES = (
    Template(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + PASSAGES
