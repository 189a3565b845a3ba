"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Fuzzy matches are accepted unless `verbatim` is set."""

    label: str
    text: str
    verbatim: bool = False


# The plain names of the three most common licenses.
BASE_NAMES = (
    LicenseTemplate("mit", "mit license", verbatim=True),
    LicenseTemplate("apache", "apache license", verbatim=True),
    LicenseTemplate("gpl", "general public license", verbatim=True),
)

# Names and abbreviations of other licenses and usage terms.
OTHER_NAMES = (
    LicenseTemplate("lgpl", "lesser general public license", verbatim=True),
    LicenseTemplate("agpl", "affero general public license", verbatim=True),
    LicenseTemplate("gfdl", "gnu free documentation license", verbatim=True),
    LicenseTemplate("mpl", "mozilla public license", verbatim=True),
    LicenseTemplate("epl", "eclipse public license", verbatim=True),
    LicenseTemplate("bsd", "bsd license", verbatim=True),
    LicenseTemplate("cc0", "cc0 1.0", verbatim=True),
    LicenseTemplate("cc-by", "cc by 4.0", verbatim=True),
    LicenseTemplate("cc-by", "creative commons attribution", verbatim=True),
    LicenseTemplate("cc-by-sa", "cc by-sa", verbatim=True),
    LicenseTemplate(
        "cc-by-sa", "creative commons attribution-sharealike", verbatim=True
    ),
    LicenseTemplate("cc-by-nd", "cc by-nd", verbatim=True),
    LicenseTemplate(
        "cc-by-nd", "creative commons attribution-noderivatives", verbatim=True
    ),
    LicenseTemplate("cc-by-nc", "cc by-nc", verbatim=True),
    LicenseTemplate(
        "cc-by-nc", "creative commons attribution-noncommercial", verbatim=True
    ),
    LicenseTemplate("all-rights-reserved", "all rights reserved", verbatim=True),
)

# Standard grants and notices of public licenses, which often appear without the license name.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    *(
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the GNU {name} "
            "as published by the Free Software Foundation",
        )
        for label, name in (
            ("gpl", "General Public License"),
            ("lgpl", "Lesser General Public License"),
            ("agpl", "Affero General Public License"),
        )
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*BASE_NAMES, *OTHER_NAMES, *NOTICES)
