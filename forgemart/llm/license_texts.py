"""License names and notice templates used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A standard license notice.

    ``name`` is a phrase of at least two words from ``text`` that distinguishes the notice from
    those of related licenses. A block is assigned the ``label`` only if it contains that phrase.
    """

    label: str
    name: str
    text: str


# Phrases that identify a license anywhere in a document, mapped to their labels.
NAME_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices of well-known licenses, or their opening sentence, and common short forms.
TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "GNU Affero",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    LicenseTemplate("all-rights-reserved", "rights reserved", "All rights reserved."),
    LicenseTemplate(
        "apache", "Apache License", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "Commons Attribution",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    LicenseTemplate("cc-by-nc", "BY-NC", "Licensed under CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc",
        "Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial",
    ),
    LicenseTemplate("cc-by-nd", "BY-ND", "Licensed under CC BY-ND"),
    LicenseTemplate(
        "cc-by-nd",
        "Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives",
    ),
    LicenseTemplate("cc-by-sa", "BY-SA", "Licensed under CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa", "Attribution-ShareAlike", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc0", "CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gfdl",
        "Free Documentation",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    LicenseTemplate(
        "gpl", "GNU General", "licensed under the GNU General Public License, version"
    ),
    LicenseTemplate(
        "gpl",
        "GNU General",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "lgpl",
        "GNU Lesser",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    LicenseTemplate("mit", "MIT License", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "associated documentation",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "Mozilla Public",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered software",
        "This is free and unencumbered software released into the public domain.",
    ),
)
