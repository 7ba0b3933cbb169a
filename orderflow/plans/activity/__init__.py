"""Jobs that simulate ongoing database activity, and the report that monitors them."""
