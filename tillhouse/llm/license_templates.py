"""Templates for the names and standard notices of common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a license.

    If `key_phrases` is set, those phrases must match exactly and the rest may match approximately.
    Otherwise the full text must match. `is_base` marks the generic name of a license family.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    is_base: bool = False


TEMPLATES = (
    # License families.
    LicenseTemplate("gpl", "GNU General Public License", is_base=True),
    LicenseTemplate("apache", "Apache License", is_base=True),
    LicenseTemplate("cc-by", "CC BY", is_base=True),
    LicenseTemplate("mit", "MIT License", is_base=True),
    # Names of versions and variants.
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    # Opening text of each license's standard notice.
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("free software", "GNU General Public"),
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache", "2.0", "except in compliance"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use", "with or without modification", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("for any purpose", "with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
