"""Templates of published licence text for detecting licence families, plus hard negatives."""


def _named(*names: str) -> tuple[str, ...]:
    """Return the standard one-line notices for each of the given licence names."""
    prefixes = (
        "Licensed under",
        "This work is licensed under",
        "Released under",
        "Distributed under the terms of",
    )
    return tuple(f"{prefix} {name}" for name in names for prefix in prefixes)


def _spdx_templates(*identifiers: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {identifier}" for identifier in identifiers)


def _creative_commons_templates(code: str, title: str) -> tuple[str, ...]:
    names = (
        f"CC {code} 4.0",
        f"CC {code} 3.0",
        f"a Creative Commons {title} 4.0 International License",
    )
    return (
        *_named(*names),
        *_spdx_templates(f"CC-{code}-4.0"),
        f"creativecommons.org/licenses/{code}/4.0",
    )


def _gnu_templates(code: str, title: str) -> tuple[str, ...]:
    grant = (
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free "
        "Software Foundation"
    )
    return (
        *_named(f"the GNU {title}", f"the GNU {code}"),
        *_spdx_templates(f"{code}-3.0"),
        grant,
    )


# Standard notices and distinctive excerpts for each licence family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL": _gnu_templates("AGPL", "Affero General Public License"),
    "Apache": (
        *_named("the Apache License, Version 2.0", "the Apache 2.0 license"),
        *_spdx_templates("Apache-2.0"),
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        *_named(
            "the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"
        ),
        *_spdx_templates("BSD-3-Clause", "BSD-2-Clause"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC-BY": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "GPL": _gnu_templates("GPL", "General Public License"),
    "ISC": (
        *_named("the ISC License"),
        *_spdx_templates("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "LGPL": _gnu_templates("LGPL", "Lesser General Public License"),
    "MIT": (
        *_named("the MIT License"),
        *_spdx_templates("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "MPL": (
        *_named("the Mozilla Public License"),
        *_spdx_templates("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "Proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "Public-Domain": (
        *_named("CC0 1.0 Universal", "the Unlicense"),
        *_spdx_templates("CC0-1.0", "Unlicense"),
        "This work is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Synthetic sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "The motorist was stopped and asked to show a license",
    "This restaurant is licensed under the laws of the state",
    "The prisoners were released under the terms of the treaty",
    "Researchers at MIT released a new version of this work",
    "The Apache helicopter was built under license",
    "All seats are reserved and the general public has no rights of entry",
    "A gnu is free to roam the commons",
    "Permission to land was granted without charge",
)
