"""Named end-to-end jobs over a folder of landed tables.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame; streaming jobs also take their own
shared work folder from the session (see :mod:`rivulet.session`).
"""
