WITH {{air}}
SELECT value, qualityControlled, component, id, time FROM readings
