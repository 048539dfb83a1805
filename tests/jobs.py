"""The jobs under test, by name, with their plan functions of (spark, data_dir)."""

from __future__ import annotations

from tillroll.plans import audits, reports
for module in (audits, reports):
    for name in dir(module):
        fn = getattr(module, name)
