"""tidewater: turn raw API envelopes into typed analytics tables on Spark.

Raw records arrive as envelopes ``(id string, success boolean, content string)``
holding one JSON document each. The library projects them into typed tables
from declarative field specs, cleans placeholder values, decodes nested
properties and coded fields, applies keyed incremental loads and joins the
results into reporting marts. Every step is a DataFrame transformation that
Spark plans and distributes.
"""

from tidewater.session import configure, read_table, work_dir

__all__ = ["configure", "read_table", "work_dir"]
