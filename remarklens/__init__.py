"""remarklens: text analytics over authored CRM remarks, as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (cleaning, tokens, n-grams);
* ``sources`` - the activity export, stored tables and lexicons;
* ``operators`` - DataFrame-in, DataFrame-out building blocks;
* ``plans`` - complete jobs over a folder of tables;
* ``streaming`` - the same preparation and counts over an arriving stream.
"""

__version__ = "0.1.0"
