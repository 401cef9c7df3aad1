"""rivulet: Spark jobs for utility-network registers.

Sewer (structures, nodes, reaches, inspections, damages) and drinking-water
(pipes, valves) registers are converted, subset, checked and merged as
DataFrame plans:

* ``rivulet.specs``     - register schemas, exchange models and class mappings
* ``rivulet.sources``   - register tables, versioned publishing, XTF transfers, map labels
* ``rivulet.functions`` - column expressions (text, numbers, dates, geometry structs)
* ``rivulet.operators`` - DataFrame operators (keys, codes, hierarchy, subsetting,
  quality checks, merges, inspection matching, water network edits)
* ``rivulet.plans``     - the end-to-end jobs, each a function of (spark, register_dir)
* ``rivulet.streaming`` - incremental merge of damage deliveries
"""

__version__ = "0.1.0"
