"""Labels and standard notice texts for common licenses, as published by the license stewards."""

from __future__ import annotations

# The GNU notice templates differ only in the license name.
_GNU_NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
)
_GNU_NOTICES = (
    "under the {}",
    "under the terms of the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation, either version 3 of the License, or"
    " (at your option) any later version.",
    "You should have received a copy of the {} along with this program.",
)
# Creative Commons license abbreviations, mapped to their full names.
_CREATIVE_COMMONS_NAMES = {
    "CC BY": "Attribution",
    "CC BY-NC": "Attribution-NonCommercial",
    "CC BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "CC BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC BY-ND": "Attribution-NoDerivatives",
    "CC BY-SA": "Attribution-ShareAlike",
}

NOTICES = (
    *(
        (label, notice.format(name))
        for label, name in _GNU_NAMES
        for notice in _GNU_NOTICES
    ),
    *(
        (abbreviation.lower().replace(" ", "-"), notice)
        for abbreviation, name in _CREATIVE_COMMONS_NAMES.items()
        for notice in (f"under {abbreviation}", f"Creative Commons {name}")
    ),
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2", "under the Apache License, Version 2.0"),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    ("cc0", "CC0 1.0 Universal"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
