"""rackline: fleet-inventory analytics on Spark.

Address slots, projects, console connections, recorded device output,
firmware profiles and gateway events are read as DataFrames and turned
into reports and catalog changes with Spark SQL operators. Nothing here
contacts a device.
"""

from rackline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
