"""Pipeline jobs that connect operators to storage, turning a CSV delivery into published marts and reports."""
