-- Postal codes of the states, the District of Columbia, the territories and associated states.
SELECT unnest(string_split(
    'AK AL AR AS AZ CA CO CT DC DE FL FM GA GU HI IA ID IL IN KS KY LA MA MD ME MH MI MN MO MP '
    || 'MS MT NC ND NE NH NJ NM NV NY OH OK OR PA PR PW RI SC SD TN TX UT VA VI VT WA WI WV WY',
    ' ')) AS code
