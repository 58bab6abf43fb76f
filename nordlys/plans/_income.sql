{{crosswalk}},
{{income_rows}}
