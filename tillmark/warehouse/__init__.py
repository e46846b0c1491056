"""Jobs that load the receipt feeds and maintain the tables derived from them.

Each job writes to the given ``database``, or to a new scratch database by default.
"""
