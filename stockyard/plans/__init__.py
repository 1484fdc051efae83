"""Jobs composing the operators: lazy layers, the written warehouse, refresh runs."""
