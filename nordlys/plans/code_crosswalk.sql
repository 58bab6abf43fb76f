WITH RECURSIVE {{crosswalk}}
SELECT code, code_forward, code_anchor FROM crosswalk
