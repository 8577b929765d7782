SELECT seq, slot, emp, dept FROM routed
